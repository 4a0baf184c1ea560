"""Toxicity scores from character n-grams.

A linear classifier over which n-grams a text holds. Each n-gram counts as much
as naive Bayes finds it telling (the log ratio of its shares in toxic and clean
texts), and logistic regression weighs the scaled features. Only the presence
of an n-gram matters, so one insult tells as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from matchcast.llm.columns import with_results
from matchcast.llm.labelled import training_texts
from matchcast.workspace import checkpoint_root

LENGTHS = (4, 5, 6)
#: N-grams are told apart by a hash of so many bits.
BITS = 22
#: Labelled documents of each class that a fit uses at most.
PER_CLASS = 4000
#: An n-gram gets a weight if its shares in the two classes lie so many standard errors apart.
TELLING = 3.5
PENALTY = 1e-5
STEPS = 300
#: Tasks that hold the labelled texts while fitting, and slices of n-grams that are merged apart.
FIT_TASKS, SLICES = 8, 16


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of the lower-cased text between two spaces."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    codes = np.where(codes < 33, np.uint32(32), codes)
    running, found = codes, []
    for n in range(2, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        running = running[:-1] * np.uint32(0x01000193) + codes[n - 1:] * np.uint32(0x9E3779B1)
        if n in LENGTHS:
            mixed = (running ^ (running >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(mixed >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def class_counts(training: DataFrame) -> DataFrame:
    """How many toxic and clean texts hold each n-gram: rows (`slice`, `at`, `clean`, `toxic`) of packed numbers.

    Tasks send the n-grams they met, slice by slice, and each slice is merged in one task.
    """
    size = (1 << BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.uint16)
        for batch in batches:
            for text, y in zip(*(c.to_pylist() for c in batch.columns)):
                counts[y, np.unique(ngrams(text))] += 1
        yield from packed(range(SLICES), counts.reshape(2, SLICES, size).swapaxes(0, 1))

    def packed(numbers, slices) -> Iterator[pa.RecordBatch]:
        for number, counts in zip(numbers, slices):
            at = np.flatnonzero(counts.any(axis=0))
            yield pa.RecordBatch.from_pydict({"slice": [number], "at": [at.astype("<i4").tobytes()],
                                              "clean": [counts[0, at].astype("<u2").tobytes()], "toxic": [counts[1, at].astype("<u2").tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), *batch.columns[1:]))
        for number, group in groupby(rows, key=lambda row: row[0]):
            total = np.zeros((2, size), np.uint16)
            for _, at, *counts in group:
                places = np.frombuffer(at.as_buffer(), "<i4")
                for y in (0, 1):
                    total[y, places] += np.frombuffer(counts[y].as_buffer(), "<u2")
            yield from packed([number], [total])

    schema = "slice bigint, at binary, clean binary, toxic binary"
    return training.mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, schema)


def telling_ngrams(counts: DataFrame, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams whose shares in the two classes lie far apart, in order, and the log ratio of these shares."""
    found = [(np.zeros(0, np.int64), np.zeros(0))]
    for row in counts.toLocalIterator():
        at = np.frombuffer(row["at"], "<i4").astype(np.int64) + row["slice"] * ((1 << BITS) // SLICES)
        held = np.stack([np.frombuffer(row[y], "<u2") for y in ("clean", "toxic")]).astype(float)
        common = (held.sum(axis=0) + 1) / (sizes.sum() + 2)
        errors = np.sqrt(common * (1 - common) * (1 / sizes).sum())
        far = np.abs(held[1] / sizes[1] - held[0] / sizes[0]) > TELLING * errors
        shares = (held[:, far] + 1) / (sizes[:, None] + 2)
        found.append((at[far], np.log(shares[1] / shares[0])))
    at, ratios = map(np.concatenate, zip(*found))
    order = np.argsort(at)
    return at[order], ratios[order]


def weigh(held: list[np.ndarray], labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression over which features each document holds, scaled; the weights and the intercept."""
    sizes = np.bincount(labels, minlength=2)
    columns = np.concatenate(held).astype(np.int32)
    rows = np.repeat(np.arange(len(held), dtype=np.int32), [len(f) for f in held])
    values = scale[columns]
    # Each document's features are few or many; their total scale sets the step.
    largest = np.bincount(rows, values ** 2, len(held)).max(initial=1)
    importance = len(labels) / (2 * sizes[labels])
    weights, speed, bias, bias_speed = np.zeros(len(scale)), np.zeros(len(scale)), 0.0, 0.0
    for _ in range(STEPS):
        ahead = weights + 0.9 * speed
        margin = np.bincount(rows, (scale * ahead)[columns], len(held)) + bias + 0.9 * bias_speed
        error = importance * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels)
        slope = scale * np.bincount(columns, error[rows], len(scale)) / len(held) + PENALTY * ahead
        speed = 0.9 * speed - 20 / largest * slope
        bias_speed = 0.9 * bias_speed - 0.5 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights * scale, float(bias)


def fit(training: DataFrame) -> tuple[np.ndarray, float]:
    """A weight for each n-gram hash, and the intercept, from rows (`text`, `y`), a bounded sample.

    Texts stay spread out; only the telling n-grams of each reach the one task
    that fits. Without rows of both classes all weights are zero, and the
    intercept gives the share of toxic rows (0 without any).
    """
    checkpoint_root(training.sparkSession)
    training = training.repartition(FIT_TASKS).checkpoint()
    table = np.zeros(1 << BITS, np.float32)
    by_class = {row["y"]: row["count"] for row in training.groupBy("y").count().collect()}
    if len(by_class) < 2:
        return table, 40.0 if 1 in by_class else -40.0
    at, scale = telling_ngrams(class_counts(training), np.array([by_class[0], by_class[1]]))
    if not len(at):
        return table, float(np.log(by_class[1] / by_class[0]))

    def hold(texts: list) -> list[list]:
        place = np.full(1 << BITS, -1, np.int32)
        place[at] = np.arange(len(at))
        found = (place[np.unique(ngrams(text))] for text in texts)
        return [[f[f >= 0].tobytes() for f in found]]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, held = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            held += [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(1)]
        weights, bias = weigh(held, np.array(labels, np.int64), scale)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    held = with_results(training, "text", hold, [("held", T.BinaryType())]).select("y", "held")
    row = held.repartition(1).mapInArrow(train, "weights binary, bias double").first()
    table[at] = np.frombuffer(row["weights"])
    return table, row["bias"]


def score_toxicity(df: DataFrame, documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add `score`, from 0 to 1, higher where a text is more likely toxic.

    Fits on the texts of `documents` that `labels` marks in its column toxic,
    at most 4000 of each class and none held out. Null and empty texts get the
    score of a text without telling n-grams. Other columns stay.
    """
    weights, bias = fit(training_texts(documents, labels, "toxic", PER_CLASS))
    # 16 MB for any corpus.
    model = df.sparkSession.sparkContext.broadcast(weights)

    def score(texts: list) -> list[list]:
        table, scores = model.value, []
        for value in texts:
            found = ngrams(value)
            found = np.unique(found[table[found] != 0])
            scores.append(1 / (1 + np.exp(-np.clip(bias + float(table[found].sum()), -40, 40))))
        return [scores]

    return with_results(df, text, score, [("score", T.DoubleType())])
