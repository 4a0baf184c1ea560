"""Run a caller's function over each entity's rows in order.

For results that no window expresses, as each depends on the ones before. The
rows of an entity follow one another in one sorted partition, and the function
gets them piece by piece, so a history of any length needs the memory of one
piece. What the function must remember lives in its own variables.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Task code travels with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Takes the pieces of one entity's rows in order and gives the results of each piece, row by row.
Transform = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def _entities(batches: Iterator[pa.RecordBatch], places: list[int]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut where the entity changes, each with its entity's number."""
    number, last = -1, None
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch), bool)
        for place in places:
            before, after = batch.column(place)[:-1], batch.column(place)[1:]
            differ = pc.or_(pc.fill_null(pc.not_equal(before, after), False), pc.xor(before.is_null(), after.is_null()))
            changes[1:] |= differ.to_numpy(zero_copy_only=False)
        first, until = ([batch.column(place)[at].as_py() for place in places] for at in (0, len(batch) - 1))
        changes[0] = first != last
        last = until
        cuts = sorted({0, *np.flatnonzero(changes).tolist(), len(batch)})
        for a, b in zip(cuts, cuts[1:]):
            number += int(changes[a])
            yield number, batch.slice(a, b - a)


def grouped_transform(df: DataFrame, entity: Sequence[str], order: Sequence[Column | str], transform: Transform,
                      added: str) -> DataFrame:
    """Add the columns `added` (as in "place bigint, value double"), which `transform` computes.

    `transform` is called once for each entity. It iterates over pieces of the
    entity's rows, in `order`, and must yield a frame with the new columns for
    each piece before it takes the next one, or later, but in turn and of the
    same length; else the run fails. Null entities are one entity. Columns with
    the new names are replaced. Rows equal in `order` come in any order, so end
    it with a key for repeatable results.

    All rows of an entity pass through one task, as each may depend on all
    before it. They are sorted on disk if need be and never held together.
    """
    fields = T._parse_datatype_string(added)
    kept = [c for c in df.columns if c not in fields.names]
    df = df.select(*kept)
    places = [kept.index(c) for c in entity]
    target = to_arrow_schema(fields)
    output = T.StructType([*df.schema.fields, *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(_entities(batches, places), key=lambda piece: piece[0]):
            waiting: deque[pa.RecordBatch] = deque()

            def handed_out(pieces=pieces, waiting=waiting) -> Iterator[pd.DataFrame]:
                for _, piece in pieces:
                    waiting.append(piece)
                    yield piece.to_pandas()

            for results in transform(handed_out()):
                piece = waiting.popleft() if waiting else None
                if piece is None or len(results) != len(piece):
                    raise ValueError("the function must give one result for each row, piece by piece")
                made = [pa.array(results[f.name], f.type, from_pandas=True) for f in target]
                yield pa.RecordBatch.from_arrays([*piece.columns, *made], names=output.names)
            if waiting or next(pieces, None) is not None:
                raise ValueError("the function left rows without a result")

    return df.repartition(*entity).sortWithinPartitions(*entity, *order).mapInArrow(run, output)


def earlier_means(spans: Sequence[int], value: str, span: str, block: int = 512) -> Transform:
    """A transform that gives `position`, from 1, and `value`, an exponentially
    weighted mean of all earlier rows of the entity.

    Each row weighs the whole history by its own span s: a row k places before
    it counts r^k, with r = (s-1)/(s+1). Null and NaN values count as places
    only; without an earlier value the mean is null. `spans` lists every span
    that occurs. The running sums of each span are all that is remembered.
    """
    spans = np.array(sorted(spans), float)
    rates = ((spans - 1) / (spans + 1))[:, None]
    block = int(min(block, 600 / -np.log(rates.min())))  # so that no power overflows

    def transform(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, sums = 0, np.zeros((2, len(spans), 1))  # of values and of weights, as seen from the next row
        for piece in pieces:
            values, own = piece[value].to_numpy(float), np.searchsorted(spans, piece[span].to_numpy())
            means = np.empty(len(piece))
            for start in range(0, len(piece), block):
                part = values[start:start + block]
                steps, known = np.arange(len(part)), ~np.isnan(part)
                terms = np.stack((np.where(known, part, 0), known))[:, None] * rates ** -steps
                # Row i weighs row j by r^(i-j); both sums of a mean leave out r^i.
                seen = np.concatenate((sums, sums + np.cumsum(terms, axis=2)), axis=2)
                top, bottom = (seen[k, own[start:start + block], steps] for k in (0, 1))
                means[start:start + block] = np.where(bottom > 0, top / np.where(bottom > 0, bottom, 1), np.nan)
                sums = seen[:, :, -1:] * rates ** len(part)
            yield pd.DataFrame({"position": np.arange(len(piece)) + position + 1, "value": means})
            position += len(piece)

    return transform
