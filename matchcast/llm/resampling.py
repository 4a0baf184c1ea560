"""Draw the documents of a corpus that resemble a target collection.

Documents and targets are compared by how often runs of words fall into a fixed
number of buckets. A document weighs as much as its runs are more common in the
target than in the corpus, and a Gumbel number added to each weight makes the
highest scores a sample without replacement, in proportion to the weights.

The texts of a batch are joined with a separator that no text can hold, so one
regular expression finds all words at once. The separators show where each
document ends, and runs of words that cross one are masked out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.llm.columns import free_name, with_results
from matchcast.workspace import checkpoint_root

#: A byte that never occurs in UTF-8.
SEPARATOR = b"\xff"
#: Letters and digits of lower-cased ASCII, and everything beyond ASCII; or a separator.
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
#: Bytes of text that are joined at a time.
TOGETHER = 1 << 22
#: Words remembered before the memory starts anew.
MEMO = 500_000


class Checksums(dict):
    """CRC-32 of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = crc32(word)
        return value


class Runs:
    """Finds the runs of up to `longest` words of many texts together."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets, self.known = longest, buckets, Checksums()

    def of(self, texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each join of some texts and each length: the first text's number, the number of texts, and document and bucket of every run."""
        part, begin, size = [], 0, 0
        for i, text in enumerate(texts):
            part.append((text or "").encode())
            size += len(part[-1])
            if size >= TOGETHER or i + 1 == len(texts):
                yield from self._joined(part, begin)
                part, begin, size = [], i + 1, 0

    def _joined(self, texts: list[bytes], begin: int):
        if len(self.known) > MEMO:
            self.known.clear()
        words = WORD.findall(SEPARATOR.join([*texts, b""]).lower())
        running = list(map(self.known.__getitem__, words))
        ends = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, words), bool, len(words)))
        places = np.arange(len(words))
        for length in range(1, self.longest + 1):
            if length > 1:  # a checksum goes on where that of the shorter run stopped
                running = list(map(crc32, [b" " + w for w in words[length - 1:]], running))
            document = np.searchsorted(ends, places[:len(running)], "left")
            whole = document == np.searchsorted(ends, places[length - 1:], "right")
            yield begin, len(texts), document[whole], np.array(running, np.int64)[whole] % self.buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts, the table's only column, fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, total = Runs(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in runs.of(batch.column(0).to_pylist()):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.astype(float)], pa.list_(pa.float64()))})

    # Doubles hold whole numbers exactly up to 2^53.
    counts = texts.mapInArrow(count, "counts array<double>").agg(Summarizer.sum(array_to_vector("counts")).alias("s")).first()["s"]
    return np.zeros(buckets) if counts is None else counts.toArray()


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target, rounded down; one is added to every count."""
    n = len(corpus)
    ratios = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratios))


def resample(df: DataFrame, target: DataFrame, percent: int, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
             seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` of the documents that resemble the texts of `target`.

    Replaces the text by `n_words`, `n_features` (runs of up to `longest` words,
    repeats counted), `weight` (the sum of their gains), `score` (weight and
    luck) and `rank`, from 1 for the highest score; null if not drawn. Only
    documents of `least_words` or more are drawn, and the share is of these,
    rounded down. Equal scores go by the smaller key.

    Null texts have no words. Luck depends on `seed` and the key alone. Equal
    keys are documents of their own. An empty table stays empty; with an empty
    target common words weigh least. Columns of these names are replaced.
    """
    checkpoint_root(df.sparkSession)
    gains = bucket_gains(*(bucket_counts(t.select(text), longest, buckets) for t in (df, target)))

    def weigh(texts: list) -> list[list]:
        runs, words, features, weights = Runs(longest, buckets), *np.zeros((3, len(texts)), np.int64)
        seen = -1
        for begin, n, document, found in runs.of(texts):
            own = slice(begin, begin + n)
            counts = np.bincount(document, minlength=n)
            if begin != seen:  # single words come first
                words[own], seen = counts, begin
            features[own] += counts
            weights[own] += np.bincount(document, gains[found], n).astype(np.int64)
        return [words.tolist(), features.tolist(), weights.tolist()]

    added = [(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    weighed = with_results(df.drop("score", "rank"), text, weigh, added).drop(text)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))

    # In order over all partitions, those that may be drawn first.
    number, offset, part = (free_name(scored, n) for n in ("_number", "_offset", "_part"))
    enough = F.col("n_words") >= least_words
    order = [enough.desc(), F.col("score").desc(), F.col(key).asc()]
    ordered = (scored.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn(number, F.monotonically_increasing_id()).checkpoint())
    sizes = ordered.groupBy(F.shiftright(number, 33).alias(part)).agg(F.count("*").alias("rows"), F.count_if(enough).alias("enough"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = sizes.select(part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(offset))
    drawn = (sizes.agg(F.sum("enough")).first()[0] or 0) * percent // 100
    rank = F.col(offset) + F.col(number).bitwiseAND((1 << 33) - 1) + 1
    return (ordered.join(starts, F.shiftright(number, 33) == F.col(part))
            .withColumn("rank", F.when(rank <= drawn, rank)).drop(number, offset, part))
