"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.workspace import checkpoint_root


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(`member`, `root`) for every linked number but the smallest of its component.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then ties itself and its smaller neighbours
    to it. Trees flatten to stars in a number of steps that grows with the
    logarithm of their size, and the table never outgrows the links.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("member"), F.least(a, b).alias("root")).distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("root", "member")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        tied = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("member"), F.least("node", "least").alias("root")).distinct())
        root = tied.groupBy("member").agg(F.min("root").alias("least"))
        links = (tied.join(root, "member").where("root != least")
                 .select(F.col("root").alias("member"), F.col("least").alias("root"))
                 .union(root).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("member", "root") % (1 << 31))).first()
        if now == before:
            return links
        before = now
