"""Quality scores from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of these vectors over its neighbours in
the whole corpus. Each word counts twice, by its letters and by its form (case,
digits, marks and length; a word said again has a form of its own), so rare
words still say something. Pooled over a document the vectors feed a network of
two layers, whose scores are then scaled to be true probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.llm.columns import with_results
from matchcast.llm.labelled import training_texts
from matchcast.llm.passages import RunHashes

WORDS, FORMS, WIDTH = 1 << 15, 1 << 13, 32
#: Labelled documents of each class that a fit uses at most.
PER_CLASS = 10_000
HIDDEN, EPOCHS, BATCH = 32, 40, 256
TOGETHER = 1 << 23
#: The tasks' sums are first added up in so many teams.
TEAMS = 16

#: Bytes by kind: small letters (and all beyond ASCII), capitals, digits, others as they are.
KINDS = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))

_random = np.random.default_rng(11)
#: Two places with a sign each make up a form's index vector; form 0 stands between documents.
PLACES = _random.integers(0, WIDTH, (FORMS, 2))
SIGNS = _random.choice((-1.0, 1.0), (FORMS, 2)) * (np.arange(FORMS) > 0)[:, None]


class WordIds:
    """Numbers for the words and the forms of texts."""

    def __init__(self):
        self.hashes = RunHashes()

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        raw = (text or "").encode()
        words = raw.split()
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        letters, = self.hashes.of([raw.lower()], [(1, 0)]) if len(words) == 1 else self.hashes.of(raw.lower().split(), [(1, 0)])
        forms, = self.hashes.of(raw.translate(KINDS).split(), [(1, 0)])
        again = np.concatenate(([False], letters[1:] == letters[:-1]))
        return ((letters % np.uint64(WORDS)).astype(np.int64),
                np.where(again, 1, 2 + (forms % np.uint64(FORMS - 2)).astype(np.int64)))


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all words and then all forms, from every text of the corpus."""
    size = (WORDS + FORMS) * WIDTH
    slices = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, total, pending, room = WordIds(), np.zeros(size), [], 0

        def add():
            words, forms = (np.concatenate(x) for x in zip(*pending))
            for own in (words, forms + WORDS):
                for a, b in ((own[1:], forms[:-1]), (own[:-1], forms[1:])):
                    for k in range(2):
                        total[:] += np.bincount(a * WIDTH + PLACES[b, k], SIGNS[b, k], size)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                words, forms = ids.of(text)
                pending.append((np.append(words, 0), np.append(forms, 0)))
                room += len(words) + 1
                if room > TOGETHER // 8:
                    add()
                    pending, room = [], 0
        if pending:
            add()
        team = TaskContext.get().partitionId() % TEAMS
        yield pa.RecordBatch.from_pydict({
            "slice": np.arange(slices) * TEAMS + team, "sums": [part.astype("<f4").tobytes() for part in np.split(total, slices)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for number, group in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(size // slices)
            for _, packed in group:
                total += np.frombuffer(packed.as_buffer(), "<f4")
            yield pa.RecordBatch.from_pydict({"slice": [number], "sums": [total.astype("<f4").tobytes()]})

    schema = "slice bigint, sums binary"
    vectors = np.zeros((slices, size // slices), np.float32)
    # Each slice is merged within teams of tasks first, so that no task meets the sums of all others.
    teams = texts.mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, schema)
    merged = (teams.withColumn("slice", F.floor(F.col("slice") / TEAMS)).repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, schema))
    for row in merged.collect():
        vectors[row["slice"]] = np.frombuffer(row["sums"], "<f4")
    vectors = vectors.reshape(-1, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(vectors: np.ndarray, ids: WordIds, text: str | None) -> np.ndarray:
    """A document's vector: means over words and forms, the spread over forms, and its length."""
    words, forms = ids.of(text)
    if not len(words):
        return np.zeros(3 * WIDTH + 1, np.float32)
    by_form = vectors[WORDS + forms]
    return np.concatenate((vectors[words].mean(axis=0), by_form.mean(axis=0), by_form.std(axis=0), [np.log1p(len(words)) / 10]))


class Network:
    """Two layers; `temperature` scales the output to true probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.temperature = 1.0
        self.layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
        order = rng.permutation(len(x))
        apart = order[:len(x) // 10]  # for the temperature
        rest = order[len(x) // 10:]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.layers]
        step = 0
        for epoch in range(EPOCHS):
            rng.shuffle(rest)
            for begin in range(0, len(rest), BATCH):
                rows, step = rest[begin:begin + BATCH], step + 1
                inputs = (x[rows] - self.mean) / self.scale
                before = inputs @ self.layers[0] + self.layers[1]
                hidden = np.maximum(before, 0)
                error = (self._share(hidden @ self.layers[2] + self.layers[3]) - y[rows]) / len(rows)
                back = np.outer(error, self.layers[2]) * (before > 0)
                slopes = [inputs.T @ back + 1e-4 * self.layers[0], back.sum(axis=0),
                          hidden.T @ error + 1e-4 * self.layers[2], error.sum(keepdims=True)]
                for p, (m, v), slope in zip(self.layers, moments, slopes):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    p -= 0.003 * (1 - epoch / EPOCHS) * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(apart):
            margins = self._margin(x[apart])
            tries = np.geomspace(0.25, 8, 41)
            loss = [np.mean(np.logaddexp(0, np.where(y[apart] == 1, -1, 1) * margins / t)) for t in tries]
            self.temperature = float(tries[int(np.argmin(loss))])

    @staticmethod
    def _share(margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._share(self._margin(x) / self.temperature)


def score_quality(df: DataFrame, documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add `score`, from 0 to 1, higher where a text is more likely good.

    Word vectors come from all of `documents`; the network is fitted on those
    that `labels` marks in its column quality, at most 10,000 of each class and
    none held out. Without rows of both classes every score is 0 if all rows
    are bad, else 1. Null and empty texts are scored as texts without words.
    Other columns stay.
    """
    context = df.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(documents.select("text")))  # 5 MB for any corpus

    def pool(texts: list) -> list[list]:
        ids = WordIds()
        return [[pooled(vectors.value, ids, t).astype("<f4").tobytes() for t in texts]]

    rows = with_results(training_texts(documents, labels, "quality", PER_CLASS), "text", pool, [("x", T.BinaryType())]).toPandas()
    if rows["y"].nunique() < 2:
        return df.withColumn("score", F.lit(0.0 if (rows["y"] == 0).any() else 1.0))
    rows = rows.sort_values(["y", "x"])  # the same fit whatever the order of arrival
    model = context.broadcast(Network(np.stack([np.frombuffer(x, "<f4") for x in rows["x"]]).astype(float), rows["y"].to_numpy()))

    def score(texts: list) -> list[list]:
        ids = WordIds()
        found = [pooled(vectors.value, ids, t) for t in texts]
        return [model.value.score(np.stack(found)).tolist() if found else []]

    return with_results(df, text, score, [("score", T.DoubleType())])
