"""Positions and ranks within large groups without a single-task window.

A window partitioned only by a coarse group (a season, a class label) sends
the whole group to one task. Here each group is cut into buckets of its
ordering key at approximate quantile bounds; positions are computed per
(group, bucket) and shifted by the number of rows of the group in earlier
buckets, taken from a small count table. The bucket is a pure function of
the key, so recomputing a lost task reproduces the same positions, and equal
keys always share a bucket, so ties stay together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_bounds(df: DataFrame, key: str, n: int) -> list[float]:
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    return sorted(set(b for b in df.approxQuantile(key, probs, 1.0 / (4 * n)) if b is not None))


def positions_within(df: DataFrame, group: Sequence[str], key: Column, order: Sequence[Column],
                     out: str, fn: Callable[[], Column] = F.row_number,
                     buckets: int | None = None) -> DataFrame:
    """Add `out`: fn() (row_number, rank, ...) over each group in `order`.

    `key` is a numeric expression that is non-decreasing along `order`
    (for a descending order, negate the value); `buckets` defaults to the
    shuffle partition count.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_key", key.cast("double"))
    bounds = _bucket_bounds(df, "_key", n)
    if bounds:
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b < F.col("_key")))
    else:
        bucket = F.lit(0)
    df = df.withColumn("_bucket", bucket.cast("int"))
    counts = df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    df = df.withColumn("_local", fn().over(local))
    j = df.join(offsets, [*group, "_bucket"])
    return (j.withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
             .drop("_key", "_bucket", "_off", "_local"))
