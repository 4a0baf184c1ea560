"""Rearrange documents so that a model learns to fill in the middle.

A document is cut into prefix, middle and suffix, and the middle goes last. The
texts are never copied for this: a document is a list of pieces, each a stretch
of one of two buffers that don't change, the batch's texts and the sentinels.
Cutting splits a piece, rearranging permutes the list, the inverse permutation
restores it, and a digest reads the pieces one after another.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.llm.columns import free_name, with_arrays

#: What stands before the prefix, the middle and the suffix.
SENTINELS = b"<P><M><S>"
MARKS = [(1, 0, 3), (1, 3, 6), (1, 6, 9)]
SENTINEL = re.compile(b"<[PMS]>")
#: The order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Bytes of text whose words are found together.
TOGETHER = 1 << 22

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

#: A stretch of a buffer: which one (0 texts, 1 sentinels), from where, to where.
Piece = tuple[int, int, int]


def split(piece: Piece, *places: int) -> list[Piece]:
    """The piece cut at places in ascending order; a part may be empty."""
    buffer, start, stop = piece
    cuts = [start, *places, stop]
    return [(buffer, a, b) for a, b in zip(cuts, cuts[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of the form, each after its sentinel."""
    return [piece for k in ORDERS[form] for piece in (MARKS[k], parts[k])]


def restore(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix, from what `arrange` made."""
    parts = dict(zip(ORDERS[form], pieces[1::2]))
    return [parts[k] for k in range(3)]


class Buffers:
    """A batch's texts and the sentinels; gives out what pieces stand for."""

    def __init__(self, texts: pa.StringArray):
        _, offsets, data = texts.buffers()
        self.bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
        self.texts = memoryview(data if data is not None else b"")
        self.all = (self.texts, memoryview(SENTINELS))

    def stretches(self, pieces: list[Piece]) -> list[memoryview]:
        return [self.all[b][start:stop] for b, start, stop in pieces]

    def digest(self, pieces: list[Piece]) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches(pieces):
            digest.update(stretch)
        return digest.hexdigest()

    def written(self, documents: list[list[Piece]]) -> pa.Array:
        """The text of each list of pieces."""
        ends = np.cumsum([0, *(sum(stop - start for _, start, stop in pieces) for pieces in documents)])
        data = b"".join(s for pieces in documents for s in self.stretches(pieces))
        return pa.Array.from_buffers(pa.string(), len(documents), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of texts laid end to end stop, and how many stop before each bound.

    A unit is a word with the white space before it; white space that closes a
    text is a unit too.
    """
    space = IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    stops = last.copy()
    stops[:-1] |= ~space[:-1] & space[1:]
    ends = np.flatnonzero(stops) + 1
    return ends, np.searchsorted(ends, bounds, "right")


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rearranged: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """Rearrange `rearranged` percent of the documents, by chance.

    Adds `n_units` (words, and white space at the end), `form`, `prefix_chars`
    and `middle_chars` (null if plain), the rearranged text `output` and its
    SHA-256 `output_sha256`. Forms: `psm` is <P>prefix<S>suffix<M>middle, `spm`
    (`suffix_first` percent of those rearranged) is <S>suffix<P>prefix<M>middle,
    and `plain` the text as it was. Texts that are empty or hold a sentinel stay
    plain. Both cuts fall between units, each place as likely as any other.

    Chance depends on `seed` and the key alone, so a rerun gives the same
    documents; equal keys, and null ones, share their luck. Null texts count as
    empty. Columns of the names above are replaced, others stay.
    """
    pair = free_name(df, "_pair")
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def run(rows: pa.StructArray) -> list:
        texts, luck = rows.flatten()
        luck = luck.to_pylist()
        buffers = Buffers(texts)
        bounds, whole = buffers.bounds, np.frombuffer(buffers.texts, np.uint8)
        found, documents, begin = [], [], 0
        while begin < len(luck):
            # As many texts as stay together under the limit, or one longer text.
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + TOGETHER, "right")) - 1)
            base = int(bounds[begin])
            ends, before = unit_ends(whole[base:bounds[end]], bounds[begin:end + 1] - base)
            before = before.tolist()
            for i in range(begin, end):
                first, n = before[i - begin], before[i - begin + 1] - before[i - begin]
                start, stop = int(bounds[i]), int(bounds[i + 1])
                h1, h2, h3, h4 = (int(luck[i][k:k + 8], 16) for k in range(0, 32, 8))
                pieces, form, chars = [(0, start, stop)], "plain", (None, None)
                if n and h3 % 100 < rearranged and not SENTINEL.search(buffers.texts, start, stop):
                    cuts = [base + int(ends[first + c - 1]) if c else start for c in sorted((h1 % (n + 1), h2 % (n + 1)))]
                    parts = split(pieces[0], *cuts)
                    form = "spm" if h4 % 100 < suffix_first else "psm"
                    chars = tuple(len(str(s, "utf-8")) for s in buffers.stretches(parts[:2]))
                    pieces = arrange(parts, form)
                documents.append(pieces)
                found.append((n, form, *chars, buffers.digest(pieces)))
            begin = end
        n_units, forms, prefix, middle, digests = zip(*found) if found else [()] * 5
        return [list(n_units), list(forms), list(prefix), list(middle), buffers.written(documents), list(digests)]

    added = [("n_units", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()),
             ("middle_chars", T.LongType()), ("output", T.StringType()), ("output_sha256", T.StringType())]
    both = F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"), draws.alias("draws"))
    return with_arrays(df.withColumn(pair, both), pair, run, added).drop(pair)


def restore_middle(df: DataFrame, output: str = "output", form: str = "form", text: str = "restored") -> DataFrame:
    """Add `text`, each document as it was before `fill_in_middle`.

    Needs only the rearranged text and its form. Null counts as an empty text,
    and as plain; a text without the sentinels of its form fails the run.
    """
    pair = free_name(df, "_pair")

    def run(rows: pa.StructArray) -> list:
        texts, forms = rows.flatten()
        buffers, documents = Buffers(texts), []
        bounds = buffers.bounds.tolist()
        for start, stop, form_of in zip(bounds, bounds[1:], forms.to_pylist()):
            pieces = [(0, start, stop)]
            if form_of in ORDERS:
                marks = [m for m in SENTINEL.finditer(buffers.texts, start, stop)]
                if [m[0] for m in marks] != [SENTINELS[3 * k:3 * k + 3] for k in ORDERS[form_of]]:
                    raise ValueError(f"a text lacks the sentinels of the form {form_of}")
                pieces = restore(split(pieces[0], *(place for m in marks for place in m.span()))[1:], form_of)
            documents.append(pieces)
        return [buffers.written(documents)]

    both = F.struct(F.coalesce(F.col(output), F.lit("")).alias("text"), F.coalesce(F.col(form), F.lit("plain")).alias("form"))
    return with_arrays(df.withColumn(pair, both), pair, run, [(text, T.StringType())]).drop(pair)
