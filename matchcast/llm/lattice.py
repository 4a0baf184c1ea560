"""Near-duplicate embeddings by lattice hashing.

A random rotation cuts a vector into pieces of eight numbers, and each piece
goes to the nearest point of the E8 lattice, the densest packing in eight
dimensions. The points of a few pieces make up a vector's cell in one table.
Vectors also visit a neighbouring cell in each table, and those that meet are
compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import component_roots
from matchcast.llm.passages import mix
from matchcast.llm.vectors import matrix, sorted_groups, unit, usable, usual_length
from matchcast.workspace import checkpoint_root

#: Random rotations; each gives one table for every PIECES pieces of eight numbers.
ROTATIONS, PIECES = 2, 2
#: Lattice cells are so many times finer than the unit ball.
FINENESS = 3.0
#: Vectors compared at once; larger cells are compared block by block.
BLOCK = 2048


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """The nearest points whose coordinates are whole and have an even sum."""
    near = np.rint(y)
    error = y - near
    worst = np.abs(error).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1, -1) * (near.sum(axis=-1, keepdims=True) % 2 != 0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def lattice_points(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest E8 point, a neighbouring one, and how much further that is.

    E8 joins the even points and the same shifted by one half everywhere; the
    neighbour is the nearest point of the other half.
    """
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    away = [((y - p) ** 2).sum(axis=-1) for p in (whole, half)]
    first = (away[0] <= away[1])[..., None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(away[0] - away[1])


def cells(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Keys of the cells that each unit vector is in: for each table its own and a neighbour."""
    length = vectors.shape[1]
    padded = -(-length // (8 * PIECES)) * 8 * PIECES
    rng, keys = np.random.default_rng(seed), []
    for rotation in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(padded, padded)))[0][:length]
        points = (vectors @ turn * FINENESS * (padded / 64) ** 0.5).reshape(len(vectors), -1, PIECES, 8)
        near, other, gap = lattice_points(points)
        probe = np.where((np.arange(PIECES) == gap.argmin(axis=2)[..., None])[..., None], other, near)
        for cell in (near, probe):
            codes = (cell * 2).astype(np.int64).astype(np.uint64).reshape(len(vectors), cell.shape[1], -1)
            key = np.arange(cell.shape[1], dtype=np.uint64)[None] + np.uint64(1000 * rotation + 1)
            for k in range(codes.shape[2]):
                key = mix(key * np.uint64(31) + codes[:, :, k])
            keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links within each group: for each member how many, and one that ties it to the rest."""
    for group in sorted_groups(batches, ["cell", "low", "high"]):
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        ids, rows, block = group["uid"].to_numpy(), group["rows"].to_numpy(), group["block"].to_numpy()
        vectors, keys = unit(matrix(group["vector"])), matrix_of_keys(group["keys"])
        cell = group["cell"][0].as_py()
        if low == high:
            a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
        else:
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
            a, b = left[a], right[b]
        if not len(a):
            continue
        links = np.zeros(len(ids), np.int64)
        for part in range(0, len(a), 1 << 17):
            x, y = a[part:part + (1 << 17)], b[part:part + (1 << 17)]
            # A pair counts in the first cell that its vectors share, in the order of the smaller uid's cells.
            x, y = np.where(ids[x] < ids[y], (x, y), (y, x))
            shared = np.zeros((len(x), keys.shape[1]), bool)
            for k in range(keys.shape[1]):
                shared |= keys[x] == keys[y, k][:, None]
            here = keys[x, shared.argmax(axis=1)] == cell
            x, y = x[here], y[here]
            links += np.bincount(x, rows[y], len(ids)).astype(np.int64) + np.bincount(y, rows[x], len(ids)).astype(np.int64)
        root = np.arange(len(ids))
        while True:  # the smallest place reachable by links
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
            if (root == before).all():
                break
        used = np.unique(np.concatenate((a, b)))
        yield pa.RecordBatch.from_pydict({"uid": ids[used], "links": links[used], "root": ids[root[used]]})


def matrix_of_keys(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def near_duplicate_vectors(df: DataFrame, least: float, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: vec_id, `n_links`, `component_id` and `kept`.

    Vectors link if their cosine, in double precision, is `least` or more.
    `n_links` counts the other rows linked directly, equal vectors included;
    `component_id` is the smallest id reachable by links, and `kept` marks it.
    Vectors that are null or zero, hold nulls or numbers that are not finite,
    or differ in length from most others link with nothing. Other columns are
    left out. Pairs are found by hashing: of those close to `least` a few in a
    thousand may be missed.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    length = usual_length(rows.where(usable("vector")), "vector")
    fit = usable("vector") & (F.size("vector") == length)
    # Equal vectors, however many, are compared as one.
    distinct = (rows.where(fit).groupBy("vector").agg(F.count("*").alias("rows"), F.min("vec_id").alias("first"))
                .withColumn("uid", F.monotonically_increasing_id()).checkpoint())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = cells(unit(matrix(batch.column("vector"))))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["uid", "rows", "vector", "keys"])

    kind = dict(distinct.dtypes)["vector"]
    keyed = distinct.select("uid", "rows", "vector").mapInArrow(
        hashed, f"uid bigint, rows bigint, vector {kind}, keys array<bigint>").checkpoint()
    places = keyed.select("uid", F.explode(F.array_distinct("keys")).alias("cell"))
    crowded = places.groupBy("cell").count().where("count > 1").select(
        "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("uid"), F.col("blocks")).cast("int")
    pairs = (places.join(crowded, "cell").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("uid", "cell", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    found = (pairs.join(keyed, "uid").repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
             .mapInArrow(lambda batches: _compare(batches, least), "uid bigint, links bigint, root bigint").checkpoint())
    roots = component_roots(found, "uid", "root")
    named = (distinct.join(found.groupBy("uid").agg(F.sum("links").alias("links")), "uid", "left")
             .join(roots, F.col("uid") == F.col("member"), "left")
             .select("vector", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first",
                     F.coalesce("root", "uid").alias("root")))
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    known = named.join(groups, "root").select("vector", "n_links", "component_id")
    linked = rows.where(fit).join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
