"""Run Arrow functions over some columns and keep the others as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores in front while the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def with_results(df: DataFrame, column: str, compute: Callable[[list], list[list]],
                 added: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add the columns `added`, computed from the values of one column.

    `compute` takes the values of a batch and returns one list per new column.
    A column of the table with the name of a new one is replaced, be it the one
    that `compute` reads.
    """
    return with_arrays(df, column, lambda array: compute(array.to_pylist()), added)


def with_arrays(df: DataFrame, column: str, compute: Callable[[pa.Array], list], added: list[tuple[str, T.DataType]]) -> DataFrame:
    """As `with_results`, but `compute` takes the Arrow array and may return Arrow arrays."""
    names = {name for name, _ in added}
    kept = [c for c in df.columns if c not in names]
    place = df.columns.index(column)
    keep = [df.columns.index(c) for c in kept]
    fields = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, t) for n, t in added])
    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(place))
            arrays = [batch.column(i) for i in keep]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, target.field(len(keep) + i).type) for i, v in enumerate(made)]
            yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    return df.mapInArrow(run, fields)
