"""Remove passages that occur more than once in a corpus.

A window is a run of consecutive words. Its count can't exceed that of any
shorter run inside it, so one short run for each window, its anchor, is enough
for a first estimate. Neighbouring windows mostly share their anchor, which
leaves about a tenth as many to count.

1. Every task counts its anchors in a count-min sketch. The merged sketch has a
   fixed size and never estimates too little.
2. Windows whose anchor may occur twice are grouped exactly, by 128 bits of
   hashes. A task sends each window on only once, so a passage that fills a
   third of the corpus reaches a group as one row from each task. Windows of a
   common anchor differ in the words around it, so they are dealt out further.
3. The words that repeated windows cover are removed.

When the corpus outgrows the sketch, more windows are grouped exactly; none is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.llm.columns import free_name, with_results
from matchcast.workspace import checkpoint_root

#: Counters of each of the sketch's two rows, as a power of two.
SKETCH_BITS = 27
#: The sketch is merged in slices of so many counters, as a power of two.
SLICE_BITS = 20
#: Words of one group of the exact count, about.
GROUP_WORDS = 4_000_000
#: An anchor found so many times is common: its windows go to many groups.
COMMON = 10_000
#: Bits for how often one part of a task met a counter; more count as the most that fits.
TIMES_BITS = 12
#: Bytes of text that a task looks at together.
TOGETHER = 1 << 23
#: Words that are hashed at once, and bytes of a single word.
PIECE_WORDS, LONG_WORD = 1 << 17, 1 << 20

_random = np.random.default_rng(2023)
#: For two independent hashes: a random number for each byte, and a base.
BYTES = _random.integers(0, 1 << 64, (2, 256), np.uint64)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of any run of words of a text, from polynomial prefix sums."""

    def __init__(self):
        self.powers = [np.ones(1, np.uint64)] * 2
        self.inverses = [np.ones(1, np.uint64)] * 2

    def _reach(self, length: int) -> None:
        if len(self.powers[0]) < length:
            room = 1 << length.bit_length()
            for tables, bases in ((self.powers, BASES), (self.inverses, [pow(b, -1, 1 << 64) for b in BASES])):
                for which, base in enumerate(bases):
                    steps = np.full(room, base, np.uint64)
                    steps[0] = 1
                    tables[which] = np.cumprod(steps, dtype=np.uint64)

    def of(self, words: list[bytes], runs: list[tuple[int, int]]) -> list[np.ndarray]:
        """For each (length, hash 0 or 1): hashes of the runs that start at each word.

        A long text is hashed piece by piece, each with the words that its last runs reach.
        """
        reach = max(n for n, _ in runs) - 1
        if len(words) <= PIECE_WORDS + reach:
            return self._of(words, runs)
        starts = range(0, len(words) - reach, PIECE_WORDS)
        pieces = [[h if at == starts[-1] else h[:PIECE_WORDS] for h in self._of(words[at:at + PIECE_WORDS + reach], runs)] for at in starts]
        return [np.concatenate(own) for own in zip(*pieces)]

    def _of(self, words: list[bytes], runs: list[tuple[int, int]]) -> list[np.ndarray]:
        if sum(map(len, words)) > LONG_WORD:  # a word of that length counts by its digest
            words = [w if len(w) <= LONG_WORD else b"\x00" + blake2b(w).digest().hex().encode() for w in words]
        joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self._reach(len(joined))
        ends = np.flatnonzero(joined == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        sums = {}
        for which in {w for _, w in runs}:
            total = np.zeros(len(joined) + 1, np.uint64)
            np.cumsum(BYTES[which][joined] * self.powers[which][:len(joined)], out=total[1:])
            sums[which] = total
        return [mix((sums[w][ends[n - 1:]] - sums[w][starts[:len(starts) - n + 1]])
                    * self.inverses[w][starts[:len(starts) - n + 1]]) for n, w in runs]


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of each `span` neighbouring hashes, the first of equals."""
    places = np.arange(len(hashes))
    width = 1
    while width < span:
        step = min(width, span - width)
        later = places[step:]
        places = places[:len(later)]
        places = np.where(hashes[later] < hashes[places], later, places)
        width += step
    return places


def anchor_length(window: int) -> int:
    return max(1, (window + 1) // 2)


def _parts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """A task's documents of a window or more as (id, hash, words), some MB at a time."""
    part, size = [], 0
    for batch in batches:
        for number, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = (text or "").encode().split()
            if len(words) >= window:
                part.append((number, text_hash, words))
                size += len(text)
            if size >= TOGETHER:
                yield part
                part, size = [], 0
    if part:
        yield part


def sketch(texts: DataFrame, window: int) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Two rows of bits, set where a counter may have reached two, each row's common counters, and the number of words.

    Tasks send the counters they touched, slice by slice, and each slice is
    merged while it streams by. The bits are 2 x 2^27 for any corpus; common
    counters, in order, are at most one for every COMMON anchors.
    """
    short, slices, common, most = anchor_length(window), 1 << SKETCH_BITS - SLICE_BITS, COMMON, (1 << TIMES_BITS) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        for part in _parts(batches, window):
            found = []
            for _, _, words in part:
                runs, = hashes.of(words, [(short, 0)])
                found.append(runs[np.unique(anchors(runs, window - short + 1))])
            found, words = np.concatenate(found), sum(len(w) for _, _, w in part)
            for row in range(2):
                cells, times = np.unique(cells_of(found, row), return_counts=True)
                ends = np.searchsorted(cells, np.arange(slices + 1) << SLICE_BITS)
                packed = ((cells & ((1 << SLICE_BITS) - 1)) << TIMES_BITS | np.minimum(times, most)).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "slice": np.arange(slices) + row * slices, "words": [words * (row + k == 0) for k in range(slices)],
                    "counters": pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for number, group in groupby(rows, key=lambda row: row[0]):
            total, words = np.zeros(1 << SLICE_BITS, np.int64), 0
            for _, more, packed in group:
                touched = np.frombuffer(packed, "<u4")
                total[touched >> TIMES_BITS] += touched & most
                words += more
            often = np.flatnonzero(total >= common) + (number % slices << SLICE_BITS)
            yield pa.RecordBatch.from_pydict({
                "slice": [number], "words": [words], "counters": [np.packbits(total > 1).tobytes()],
                "common": [often.astype("<i8").tobytes()]})

    schema = "slice bigint, words bigint, counters binary"
    merged = (texts.mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, f"{schema}, common binary"))
    bits, words = np.zeros((2 * slices, (1 << SLICE_BITS) // 8), np.uint8), 0
    often = [np.zeros(0, np.int64)] * (2 * slices)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["counters"], np.uint8)
        often[row["slice"]] = np.frombuffer(row["common"], "<i8")
        words += row["words"]
    return bits.reshape(2, -1), [np.concatenate(often[:slices]), np.concatenate(often[slices:])], words


def cells_of(hashes: np.ndarray, row: int) -> np.ndarray:
    """The counter that each hash has in a row of the sketch."""
    return ((hashes >> np.uint64(row * 32)) & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def same_as_another(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks pairs of numbers that occur again, and one of each such set."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    equal = np.concatenate(([False], (a[1:] == a[:-1]) & (b[1:] == b[:-1]), [False]))[:len(a) + 1]
    again, leader = np.zeros((2, len(a)), bool)
    again[order] = equal[:-1] | equal[1:]
    leader[order] = equal[1:] & ~equal[:-1]
    return again, leader


def covered(owners: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first word and end of each run that windows at these places cover."""
    order = np.lexsort((places, owners))
    owners, places = owners[order], places[order]
    new = np.concatenate(([True], (np.diff(owners) != 0) | (np.diff(places) > window)))[:len(places)]
    return owners[new], places[new], places[np.roll(new, -1)] + window


#: Neighbouring windows of one document that share an anchor.
RUN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("place", "<i4"), ("windows", "<i4")])
#: A run of words to take out of a document.
SPAN = np.dtype([("doc", "<i8"), ("text", "<i8"), ("first", "<i4"), ("end", "<i4")])


def spans_of(ids: np.ndarray, owners: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(owners), SPAN)
    spans["doc"], spans["text"] = ids[owners].T
    spans["first"], spans["end"] = firsts, ends
    return spans


def split_by(numbers: np.ndarray, groups: np.ndarray, rows: np.ndarray) -> list[bytes]:
    """The rows of each of some groups, packed; `numbers` gives the group of each row, in order."""
    return [rows[a:b].tobytes() for a, b in zip(np.searchsorted(numbers, groups), np.searchsorted(numbers, groups, "right"))]


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Rows (`_id`, `_hash`, `spans`): the words that repeated windows cover.

    `texts` has a number and a hash for each document, not null, and its text.
    `spans` holds the first word of a covered run and the word after its last,
    by turns, in order. Documents without any are left out.
    """
    bits, often, words = sketch(texts, window)
    twice = texts.sparkSession.sparkContext.broadcast(bits)
    common = texts.sparkSession.sparkContext.broadcast(often)
    groups, short = max(1, -(-words // GROUP_WORDS)), anchor_length(window)

    def maybe_again(hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row in range(2):
            cells = cells_of(hashes, row)
            found &= twice.value[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 > 0
        return found

    def group_of(anchor: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Equal windows share a group; so do all windows of an anchor that is not common."""
        spread = np.ones(len(anchor), bool)
        for row in range(2):
            spread &= np.isin(cells_of(anchor, row), common.value[row])
        return (np.where(spread, whole, anchor) % np.uint64(groups)).astype(np.int64)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        for part in _parts(batches, window):
            found = []
            for k, (_, _, words) in enumerate(part):
                runs, whole = hashes.of(words, [(short, 0), (window, 1)])
                anchor = anchors(runs, window - short + 1)
                at = np.flatnonzero(maybe_again(runs)[anchor])
                found.append((np.full(len(at), k), at, runs[anchor[at]], whole[at]))
            owner, place, anchor, whole = map(np.concatenate, zip(*found))
            again, leader = same_as_another(whole, anchor)
            ids = np.array([p[:2] for p in part], np.int64).reshape(-1, 2)
            known = spans_of(ids, *covered(owner[again], place[again], window))
            # Other tasks need to hear of each window once only.
            owner, place, anchor, whole = (x[~again | leader] for x in (owner, place, anchor, whole))
            group = group_of(anchor, whole)
            order = np.argsort(group, kind="stable")
            owner, place, anchor, whole, group = (x[order] for x in (owner, place, anchor, whole, group))
            first = np.flatnonzero(np.concatenate((
                [True], (np.diff(group) != 0) | (np.diff(owner) != 0) | (np.diff(place) != 1)
                | (anchor[1:] != anchor[:-1])))[:len(owner)])
            runs = np.empty(len(first), RUN)
            runs["anchor"], runs["place"], runs["windows"] = anchor[first], place[first], np.diff(np.append(first, len(owner)))
            runs["doc"], runs["text"] = ids[owner[first]].T
            # A row for each group that gets something, so rows grow with the text alone.
            to = np.arange(len(known)) * groups // max(1, len(known))
            used = np.union1d(group, to)
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()), pa.array(split_by(group[first], used, runs), pa.binary()),
                pa.array(split_by(group, used, whole), pa.binary()), pa.array(split_by(to, used, known), pa.binary())],
                names=["group", "runs", "hashes", "known"])

    def exact(table: pa.Table) -> pa.Table:
        """Spans of windows that two tasks sent, and those known before, by document and text."""
        runs, whole, known = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                              for name, kind in (("runs", RUN), ("hashes", np.uint64), ("known", SPAN)))
        run = np.repeat(np.arange(len(runs)), runs["windows"])
        again, _ = same_as_another(whole, runs["anchor"][run])
        at, run = np.flatnonzero(again), run[again]
        place = runs["place"][run] + at - (np.cumsum(runs["windows"]) - runs["windows"])[run]
        ids, owner = np.unique(np.stack((runs["doc"][run], runs["text"][run]), axis=1), axis=0, return_inverse=True)
        spans = np.concatenate((known, spans_of(ids, *covered(owner.ravel(), place, window))))
        to = mix(spans["text"].astype(np.uint64) ^ mix(spans["doc"].astype(np.uint64))) % np.uint64(groups)
        order = np.argsort(to, kind="stable")
        used = np.unique(to)
        return pa.table({"group": pa.array(used, pa.int32()), "spans": pa.array(split_by(to[order], used, spans[order]), pa.binary())})

    def together(table: pa.Table) -> pa.Table:
        """The spans of each document in one row."""
        spans = np.sort(np.frombuffer(b"".join(table["spans"].to_pylist()), SPAN), order=["doc", "text", "first"])
        new = np.flatnonzero(np.concatenate((
            [True], (np.diff(spans["doc"]) != 0) | (np.diff(spans["text"]) != 0)))[:len(spans)])
        turns = np.stack((spans["first"], spans["end"]), axis=1).ravel()
        return pa.table({"_id": spans["doc"][new], "_hash": spans["text"][new], "spans": pa.ListArray.from_arrays(
            pa.array(np.append(new, len(spans)) * 2, pa.int32()), pa.array(turns, pa.int32()))})

    return (texts.mapInArrow(candidates, "group int, runs binary, hashes binary, known binary")
            .groupBy("group").applyInArrow(exact, "group int, spans binary")
            .groupBy("group").applyInArrow(together, "_id bigint, _hash bigint, spans array<int>"))


def remove_repeated_passages(df: DataFrame, window: int, doc_id: str = "doc_id", text: str = "text",
                             tidy: bool = False) -> DataFrame:
    """Take out every word covered by a run of `window` words that occurs again.

    Words are parted by ASCII white space and compared as they are; the other
    occurrence may be in the same document. All copies go, the first too. What
    is left is joined by single spaces; a text that loses nothing stays as it
    is unless `tidy`. Null texts stay null. Adds `n_words`, the words of the
    input, and `n_removed`; other columns stay.
    """
    checkpoint_root(df.sparkSession)
    number, text_hash, spans = (free_name(df, n) for n in ("_id", "_hash", "spans"))
    marked = df.withColumns({number: F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)), text_hash: F.xxhash64(text)})
    found = repeated_spans(marked.select(number, text_hash, text), window)
    both = marked.join(found.toDF(number, text_hash, spans), [number, text_hash], "left").drop(number, text_hash)
    pair = free_name(both, "pair")

    def remove(rows: list) -> list[list]:
        done = []
        for row in rows:
            value, cuts = row["text"], row["spans"] or []
            words = (value or "").encode().split()
            keep = np.ones(len(words), bool)
            for a, b in zip(cuts[::2], cuts[1::2]):
                keep[a:b] = False
            if value is not None and (tidy or cuts):
                value = b" ".join([w for w, k in zip(words, keep.tolist()) if k] if cuts else words).decode()
            done.append((value, len(words), int(len(words) - keep.sum())))
        return [list(c) for c in zip(*done)] if done else [[], [], []]

    order = [c for c in df.columns if c not in ("n_words", "n_removed")]
    return with_results(
        both.withColumn(pair, F.struct(F.col(text).alias("text"), F.col(spans).alias("spans"))).drop(text, spans), pair, remove,
        [(text, T.StringType()), ("n_words", T.LongType()), ("n_removed", T.LongType())]).select(*order, "n_words", "n_removed")
