"""Nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, by their projection
on the direction between two random groups. All rows are then sorted into the
leaves. A query goes down all trees through one shared queue, which always
opens the branch whose border lies nearest, until it has a fixed share of all
leaves. What these leaves hold is ranked by the exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.vectors import matrix, unit, usable, usual_length
from matchcast.workspace import checkpoint_root

#: Vectors that the trees are fitted on at most.
SAMPLE = 10_000
TREES, DEPTH, LEAST_LEAF = 10, 6, 60
#: Share of all leaves that a query looks into.
SHARE = 0.15
#: Candidates and queries compared at once, about.
BLOCK = 16_384


class Forest:
    """Directions and borders of all trees, numbered like a binary heap."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        self.depth = max(0, min(DEPTH, int(np.log2(max(1, len(sample)) / LEAST_LEAF)) if len(sample) > LEAST_LEAF else 0))
        rng = np.random.default_rng(seed)
        self.directions = np.zeros((TREES, 1 << self.depth, sample.shape[1]))
        self.borders = np.zeros((TREES, 1 << self.depth))
        for tree in range(TREES):
            parts = {1: sample}
            for node in range(1, 1 << self.depth):
                own = parts.pop(node)
                direction = rng.normal(size=sample.shape[1])
                if len(own) > 1:
                    a, b = own[rng.choice(len(own), 2, replace=False)]
                    for _ in range(3):
                        upper = own @ (a - b) > np.median(own @ (a - b))
                        if upper.all() or not upper.any():
                            break
                        a, b = own[upper].mean(axis=0), own[~upper].mean(axis=0)
                    direction = a - b if np.abs(a - b).sum() > 1e-9 else direction
                direction /= np.linalg.norm(direction)
                heights = own @ direction
                border = np.median(heights) if len(own) else 0.0
                self.directions[tree, node], self.borders[tree, node] = direction, border
                parts[2 * node], parts[2 * node + 1] = own[heights <= border], own[heights > border]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        found = []
        for tree in range(TREES):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                heights = np.einsum("ij,ij->i", vectors, self.directions[tree, node])
                node = 2 * node + (heights > self.borders[tree, node])
            found.append(node - (1 << self.depth) + (tree << self.depth))
        return np.stack(found, axis=1)

    def search(self, query: np.ndarray) -> list[int]:
        """The leaves to look into, from one queue for all trees."""
        size = 1 << self.depth
        wanted = max(1, round(SHARE * TREES * size)) if self.depth else 1
        above = (self.directions @ query - self.borders).tolist()
        queue, found = [(0.0, tree, 1) for tree in range(TREES)], []
        while queue and len(found) < wanted:
            away, tree, node = heapq.heappop(queue)
            while node < size:
                height = above[tree][node]
                heapq.heappush(queue, (max(away, abs(height)), tree, 2 * node + (height <= 0)))
                node = 2 * node + (height > 0)
            found.append(node - size + (tree << self.depth))
        return found


def nearest(df: DataFrame, queries: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): the `k` nearest rows found for each query row.

    `queries` says which rows are queries; candidates are all rows but those
    with the query's own id. `score` is the cosine in double precision; ties go
    to the smaller id. Rows whose id is null, or whose vector is null or zero,
    holds nulls or numbers that are not finite, or differs in length from most
    others take no part. Repeated ids count once, with their best score.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.where(F.col(vec_id).isNotNull() & usable(vector)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    length = usual_length(rows, "vector")
    rows = rows.where(F.size("vector") == length)
    kind = dict(rows.dtypes)["vector"]
    # Of equal vectors only the k + 1 smallest ids can be an answer.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows.select("id", "vector").distinct().withColumn("n", first).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    size = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"]
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = spark.sparkContext.broadcast(Forest(unit(np.stack(sample.to_numpy()).astype(float))))

    def with_leaves(search: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = unit(matrix(batch.column("vector")))
                found = [forest.value.search(v) for v in vectors] if search else forest.value.leaves(vectors).tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "leaves"])
        return run

    asked = rows.where("asks").select("id", "vector").distinct()
    depth = forest.value.depth
    # Leaves hold a like share of the rows each, so the blocks of a leaf do too.
    row_blocks = max(1, -(-size // (BLOCK << depth)))
    query_blocks = max(1, -(-asked.count() // (4 * BLOCK)))

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block_of(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    one_leaf = F.explode(F.slice("leaves", 1, 1) if depth == 0 else F.col("leaves"))
    candidates = (distinct.mapInArrow(with_leaves(False), f"vector {kind}, ids array<bigint>, leaves array<bigint>")
                  .select("vector", "ids", one_leaf.alias("leaf"), block_of("vector", row_blocks).alias("part"))
                  .withColumn("query_part", spread(query_blocks)))
    visits = (asked.mapInArrow(with_leaves(True), f"id bigint, vector {kind}, leaves array<bigint>")
              .select("id", "vector", F.explode("leaves").alias("leaf"), block_of("id", query_blocks).alias("query_part"))
              .withColumn("part", spread(row_blocks)))

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        """The k best of one leaf for each query."""
        answers: list[tuple[int, int, float]] = []
        if len(asking) and len(held):
            questions, vectors = unit(matrix(asking["vector"])), unit(matrix(held["vector"]))
            originals = matrix(held["vector"]), matrix(asking["vector"])
            lengths = [np.sqrt((m * m).sum(axis=1)) for m in originals]
            ids = held["ids"].to_pylist()
            enough = min(k + 1, len(vectors))
            for begin in range(0, len(questions), 256):
                near = questions[begin:begin + 256] @ vectors.T
                last = -np.partition(-near, enough - 1, axis=1)[:, enough - 1]
                for row, (scores, least) in enumerate(zip(near, last), begin):
                    at = np.flatnonzero(scores >= least - 1e-12)
                    exact = (originals[0][at] * originals[1][row]).sum(axis=1) / (lengths[0][at] * lengths[1][row])
                    own = asking["id"][row].as_py()
                    best = sorted((-s, i) for s, place in zip(exact.tolist(), at) for i in ids[place] if i != own)[:k]
                    answers += [(own, i, -s) for s, i in best]
        columns = list(zip(*answers)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["leaf", "part", "query_part"]
    found = visits.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        rank, "query_id bigint, vec_id bigint, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
