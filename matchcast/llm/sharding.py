"""Uniform shuffle of a table into shards whose row counts are exact.

How many rows each block of the input sends to each shard is drawn first, from
the distribution that a uniform shuffle would give (multivariate
hypergeometric). Each block then deals out its rows, already in random order,
by these counts, and each shard puts what it receives into random order again.
No row is ever moved twice, and no shard misses its size.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.workspace import checkpoint_root

#: Rows of a block, as a power of two.
BLOCK_BITS = 20
#: Between two seeds. Each partition adds its number to the seed, so that near seeds would share their random numbers.
APART = 1 << 40
#: Rows that one task orders at once within a shard, about.
BUCKET_ROWS = 1 << 16


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows taken from `good` + `bad` ones are good.

    Walks outwards from the likeliest count until the probabilities passed
    exceed a uniform number; exact for counts of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    above = below = mode
    p_above = p_below = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - p_above
    while left >= 0 and (above < high or below > low):
        if above < high:
            p_above *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= p_above
            if left < 0:
                return above
        if below > low:
            p_below *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= p_below
            if left < 0:
                return below
    return mode


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; lines sum to `blocks`, columns to `shards`."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        line, others = [], sum(room)
        for shard, free in enumerate(room):
            others -= free
            sent = draw_hypergeometric(rng, free, others, size) if size else 0
            line.append(sent)
            size -= sent
            room[shard] -= sent
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 within the shard).

    Every arrangement is equally likely and shard sizes differ by one row at
    most, whatever the rows hold: nulls, equal rows and skewed keys are dealt
    out like any others. With fewer rows than shards the last shards stay
    empty; an empty table stays empty. Columns named shard or slot are replaced.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.drop("shard", "slot").select(F.struct("*").alias("_in"))  # no column can clash
    row, order = "_row", "_order"
    # The first permutation: rows in random order within their partition, numbered.
    dealt = (df.withColumn(order, F.rand(seed)).sortWithinPartitions(order)
             .withColumn(row, F.monotonically_increasing_id())
             .withColumn(order, F.rand(seed + APART)).checkpoint())

    block = F.shiftright(row, BLOCK_BITS)
    sizes = dealt.groupBy(block.alias("block")).count().orderBy("block").collect()
    total = sum(r["count"] for r in sizes)
    matrix = communication_matrix([r["count"] for r in sizes],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    lines = []
    for size, line in zip(sizes, matrix):
        ends = [sum(line[:s + 1]) for s in range(shards)]
        lines.append({"_block": size["block"], "_ends": ends})
    # A line for each 2^20 rows: small next to the rows themselves.
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(lines)), "array<struct<_block: bigint, _ends: array<bigint>>>")))

    rank = F.col(row).bitwiseAND((1 << BLOCK_BITS) - 1)
    buckets = max(1, -(-total // shards // BUCKET_ROWS))
    sent = (dealt.join(F.broadcast(plan), block == F.col("_block"))
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= rank)))
            .withColumn("_bucket", F.floor(F.col(order) * buckets))
            .drop("_block", "_ends"))

    # The second permutation: buckets of the random numbers follow one another.
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy(F.col("shard").alias("_shard"), F.col("_bucket").alias("_part")).count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("shard", "_bucket").orderBy(order, row)
    return (sent.withColumn("slot", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_bucket") == F.col("_part")))
            .withColumn("slot", F.col("slot") + F.col("_start"))
            .select("_in.*", "shard", "slot"))
