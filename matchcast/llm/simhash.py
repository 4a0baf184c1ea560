"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most `radius` bits apart agree in all but `radius` of their
bands, so they meet in at least one of the groups keyed by the other bands.
Within a group only the bits left out can differ, which bounds the number of
distinct fingerprints in it whatever the documents hold. There they are kept as
bit planes (plane k holds bit k of all members), and one fingerprint is
compared with all members at once by a bitwise counter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from matchcast.llm.columns import with_results
from matchcast.llm.components import component_roots
from matchcast.workspace import checkpoint_root

SEED = 42
BANDS = 8
ALL = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Words are parted by ASCII white space; only A-Z are lower-cased. A text of
    fewer words is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else (words,)
    hashes = np.array([xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def linked_groups(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, root) for members joined by steps of at most `radius` bits."""
    prints = [p & ALL for p in prints]
    either = both = prints[0]
    for p in prints:
        either, both = either | p, both & p
    varying = [k for k in range(64) if (either ^ both) >> k & 1]
    planes = [(k, int("".join("1" if p >> k & 1 else "0" for p in reversed(prints)), 2)) for k in varying]
    everyone = (1 << len(prints)) - 1
    # Counters start so that one difference too many carries out of them.
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    counters = [everyone if start >> j & 1 else 0 for j in range(width)]

    def near(p: int) -> int:
        count, far = counters[:], 0
        for k, plane in planes:
            carry = plane ^ everyone if p >> k & 1 else plane
            for j in range(width):
                count[j], carry = count[j] ^ carry, count[j] & carry
            far |= carry
            if far == everyone:
                break  # all others are out of reach
        return everyone & ~far

    links, left = [], everyone
    while left:
        root = (left & -left).bit_length() - 1
        left &= left - 1
        reached = [root]
        while reached and left:
            found = near(prints[reached.pop()]) & left
            left ^= found
            while found:
                member = (found & -found).bit_length() - 1
                found &= found - 1
                reached.append(member)
                links.append((prints[member], prints[root]))
    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct values of `fingerprint` at
    most `radius` bits apart, without listing every pair of a group."""
    step = 64 // BANDS
    masks = [ALL ^ sum(((1 << step) - 1) << (step * k) for k in left_out) for left_out in combinations(range(BANDS), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    groups = (prints.select("fingerprint").distinct().select("fingerprint", F.inline(keys))
              .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for members in batch.column(0).to_pylist() for pair in linked_groups(members, radius)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return groups.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(df: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, `text_hash`, `fingerprint`, `component_id` and `kept`.

    `component_id` is the smallest id among documents connected by fingerprints
    at most `radius` bits apart. `kept` marks that document; rows that repeat
    both its id and its text are marked too. Null and empty texts have
    fingerprint zero and link like any other. Null ids come last. Other columns
    are left out.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    prints = with_results(rows, "text", lambda texts: [[fingerprint(t, shingle) for t in texts]],
                          [("fingerprint", T.LongType())]).drop("text").checkpoint()
    roots = component_roots(fingerprint_links(prints, radius), "a", "b")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    distinct = (prints.groupBy("fingerprint").agg(first.alias("first"))
                .join(roots, F.col("fingerprint") == F.col("member"), "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = distinct.groupBy("root").agg(F.min("first").alias("first"))
    named = distinct.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def drop_near_duplicates(df: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    All columns stay. Rows repeated in full leave one row.
    """
    kept = (near_duplicates(df, shingle, radius, doc_id, text).where("kept")
            .select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return (df.select(F.struct("*").alias("_in"), F.coalesce(doc_id, F.lit(-1)).alias("_id"), F.xxhash64(text).alias("_hash"))
            .join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("_in.*"))
