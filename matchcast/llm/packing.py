"""Pack documents into as few training sequences as possible.

Documents are cut only where they exceed a sequence. The pieces are dealt into
blocks of a few thousand, and each block is packed by a grouping genetic
algorithm: a child takes over well-filled sequences of one parent whole, drops
the other parent's sequences that hold the same pieces, and best-fits the
pieces displaced. Several islands evolve each block, and between epochs the
best packing of each island moves to the next one.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchcast.llm.columns import free_name, with_results
from matchcast.llm.tokens import load_tokenizer
from matchcast.workspace import checkpoint_root

BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
CHILDREN = 18
POPULATION = 6

PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))

FOUND = T.StructType([
    T.StructField("block", T.LongType()), T.StructField("island", T.IntegerType()),
    T.StructField("bins", T.ArrayType(T.IntegerType())), T.StructField("offsets", T.ArrayType(T.IntegerType()))])


def cut_documents(df: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, text: str = "text") -> DataFrame:
    """One row per piece of at most `capacity` ids, in place of the text.

    A document's ids are its tokens and then `end_id`, so a null or empty text
    still is one piece of one id.
    """
    tokenizer, last = load_tokenizer(df.sparkSession, vocabulary), end_id.to_bytes(4, "little")

    def cut(texts: list) -> list[list]:
        rows = []
        for value in texts:
            packed = tokenizer.value.encode(value) + last
            pieces = [packed[i:i + 4 * capacity] for i in range(0, len(packed), 4 * capacity)]
            rows.append([{"piece": k, "start": k * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                         for k, p in enumerate(pieces)])
        return [rows]

    cuts = free_name(df, "_pieces")
    cut_up = with_results(df, text, cut, [(cuts, PIECES)]).drop(text, "piece", "start", "length", "ids_crc32")
    return cut_up.select(*[c for c in cut_up.columns if c != cuts], F.inline(cuts))


#: A sequence in the making: the room left in it, and its pieces.
Bin = tuple[int, list[int]]


def best_fit(lengths: list[int], pieces: list[int], capacity: int, bins: list[Bin]) -> list[Bin]:
    """Put each piece, in the order given, where it leaves the least room.

    `bins` holds the packing so far and is extended.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for k, (room, _) in enumerate(bins):
        open_bins[room].append(k)
        rooms |= 1 << room
    for i in pieces:
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            room -= length
            bins[k] = (room, [*bins[k][1], i])
        else:
            room, k = capacity - length, len(bins)
            bins.append((room, [i]))
        open_bins[room].append(k)
        rooms |= 1 << room
    return bins


def fitness(bins: list[Bin], capacity: int) -> tuple[int, int]:
    """Fewer bins first, then fuller ones beside emptier ones."""
    return -len(bins), sum((capacity - room) ** 2 for room, _ in bins)


def cross(lengths: list[int], giver: list[Bin], taker: list[Bin], capacity: int, rng: random.Random) -> list[Bin]:
    """A packing with some of the giver's fullest bins and the rest of the taker's."""
    slack = rng.choice((0, 1, 4, 16))
    injected = [b for b in giver if b[0] <= slack and rng.random() < 0.7]
    taken = {i for _, members in injected for i in members}
    kept, displaced = [], []
    for b in taker:
        if taken.isdisjoint(b[1]) and rng.random() > 0.05:
            kept.append(b)
        else:
            displaced += [i for i in b[1] if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, capacity, injected + kept)


def evolve(lengths: list[int], capacity: int, elites: list[list[Bin]], seed: int) -> list[Bin]:
    """The best packing found by crossing `elites` and random packings.

    Starts from two parents and keeps the best POPULATION packings. Ends early
    at a child that no packing can beat, or if an elite is one.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    population = [*elites]
    if elites and len(best := max(elites, key=lambda b: fitness(b, capacity))) <= least:
        return best
    while len(population) < 2:
        noisy = sorted(range(len(lengths)), key=lambda i: -lengths[i] * rng.uniform(0.8, 1.2))
        population.append(best_fit(lengths, noisy, capacity, []))
    scored = [(fitness(b, capacity), b) for b in population]
    for _ in range(CHILDREN):
        giver, taker = (s[1] for s in rng.sample(scored, 2))
        child = cross(lengths, giver, taker, capacity, rng)
        if len(child) <= least:
            return child
        scored = sorted([(fitness(child, capacity), child), *scored], key=lambda s: s[0], reverse=True)[:POPULATION]
    return scored[0][1]


def pack(pieces: DataFrame, capacity: int, length: str = "length", seed: int = 0) -> DataFrame:
    """Add `sequence_id` and `offset`, the place of each piece in its sequence.

    `length` must be from 1 to `capacity` in every row; else the run fails.
    Offsets are gapless from 0. Equal rows are pieces of their own. An empty
    table stays empty. Columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    names = pieces.columns
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    # A row's number decides its block, so no key can crowd one.
    dealt = pieces.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block"),
                          F.struct(*names).alias("row"))
    state = (dealt.groupBy("block").agg(F.collect_list("row").alias("rows"))
             .withColumn("lengths", F.col("rows")[length].cast("array<int>"))
             .withColumn("elites", F.lit(None).cast("array<struct<island: int, bins: array<int>, offsets: array<int>>>"))
             .checkpoint())

    for epoch in range(EPOCHS):
        islands = state.select("block", "lengths", "elites", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
        found = islands.repartition("block", "island").mapInArrow(_evolver(capacity, seed + epoch), FOUND)
        # Each island meets its own and its neighbour's best packing next.
        met = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("island", "bins", "offsets"))).alias("elites"))
        state = state.drop("elites").join(met, "block").checkpoint()

    best = F.array_min(F.transform("elites", lambda e: F.struct(F.array_max(e["bins"]), e["bins"], e["offsets"])))
    return (state.select("block", "rows", best.alias("best"))
            .select("block", F.explode(F.arrays_zip(
                "rows", F.col("best.bins").alias("bins"), F.col("best.offsets").alias("offsets"))).alias("at"))
            .select("at.rows.*", (F.shiftleft("block", 32) + F.col("at.bins")).alias("sequence_id"),
                    F.col("at.offsets").cast("long").alias("offset")))


def _evolver(capacity: int, seed: int):
    """Runs one island per row; a packing travels as each piece's bin and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, island = row["lengths"], row["island"]
                if not 0 < min(lengths) <= max(lengths) <= capacity:
                    raise ValueError(f"lengths must be from 1 to {capacity}")
                elites = []
                for source in {island, (island + 1) % ISLANDS} if row["elites"] else ():
                    bins: dict[int, list[int]] = {}
                    for i, k in enumerate(row["elites"][source]["bins"]):
                        bins.setdefault(k, []).append(i)
                    elites.append([(capacity - sum(lengths[i] for i in members), members) for members in bins.values()])
                number, offset = [0] * len(lengths), [0] * len(lengths)
                for k, (_, members) in enumerate(evolve(lengths, capacity, elites, row["block"] * 1000 + island * 10 + seed)):
                    filled = 0
                    for i in members:
                        number[i], offset[i] = k, filled
                        filled += lengths[i]
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "island": island, "bins": number, "offsets": offset}],
                    schema=to_arrow_schema(FOUND))

    return run
