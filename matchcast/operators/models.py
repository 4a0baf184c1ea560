"""Model design and fold assignment.

Features are assembled with built-in expressions (no Python UDF): an array of
the numeric columns, and the places of the indicators that are 1. Folds are
plain column expressions, so fold membership travels with each row into the
fitting passes (`matchcast.operators.glm`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelSpec:
    """What one model reads: label, numeric features and indicator levels.

    `indicators` maps an id column to (output name prefix, kept levels).
    """
    name: str
    label: str
    numeric: tuple[str, ...]
    indicators: tuple[tuple[str, str, tuple[str, ...]], ...] = field(default_factory=tuple)
    kind: str = "linear"  # or "logistic"

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for _, prefix, levels in self.indicators:
            names += [f"{prefix}_{lvl}" for lvl in levels]
        return names


def with_design(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add `features`, `hot` and `label` for `spec`.

    `features` holds the numeric values, NULL when one of them is NULL. `hot`
    holds the place of each indicator column's 1 among all kept levels, -1 for
    NULL ids and those without a level. Places come from a joined dictionary,
    so neither rows nor plan grow with the number of levels.
    """
    spark, places, start = df.sparkSession, [], 0
    for k, (id_col, _, levels) in enumerate(spec.indicators):
        place, level = f"_place{k}", f"_level{k}"
        table = pa.table({level: pa.array(levels, pa.string()), place: pa.array(range(start, start + len(levels)), pa.int32())})
        df = df.join(spark.createDataFrame(table), F.col(id_col) == F.col(level), "left").drop(level)
        places.append(place)
        start += len(levels)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.numeric])
    return df.withColumns({
        "features": F.when(complete, F.array(*[F.col(c).cast("double") for c in spec.numeric])),
        "hot": F.array(*[F.coalesce(place, F.lit(-1)) for place in places]).cast("array<int>"),
        "label": F.col(spec.label).cast("double")}).drop(*places)


def dense_features(spec: ModelSpec) -> Column:
    """The numeric values and a 0 or 1 for every kept level, in one array."""
    levels = sum(len(levels) for _, _, levels in spec.indicators)
    if not levels:
        return F.col("features")
    ones = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.array_contains("hot", k).cast("double"))
    return F.concat("features", ones)


def hashed_fold(parts: Sequence[Column], seed: int, k: int) -> Column:
    """Fold from the MD5 of 'seed|part|part|...': the first 8 hex digits as
    an unsigned integer, modulo k. Depends only on the row's own key."""
    text = F.concat_ws("|", F.lit(str(seed)), *parts)
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")


def stratified_fold_bounds(class_counts: dict, k: int) -> dict:
    """Fold boundaries of unshuffled stratified k-fold.

    Sort all labels; fold f receives as many rows of class c as the sorted
    labels hold at positions congruent to f modulo k. A class's rows, in
    order, fill fold 0 first. Returns, per class, the first within-class
    position (0-based) of each fold.
    """
    starts, offset = {}, 0
    for c in sorted(class_counts):
        n = class_counts[c]
        # positions below x that are congruent to f: (x - f + k - 1) // k
        sizes = [(offset + n - f + k - 1) // k - (offset - f + k - 1) // k for f in range(k)]
        bounds, acc = [], 0
        for s in sizes:
            bounds.append(acc)
            acc += s
        starts[c] = bounds
        offset += n
    return starts


def fold_from_position(label: Column, position0: Column, bounds: dict) -> Column:
    """Fold of a row from its class and 0-based within-class position."""
    expr = None
    for c, starts in bounds.items():
        f = F.lit(0)
        for i, s in enumerate(starts):
            if i:
                f = F.when(position0 >= F.lit(s), F.lit(i)).otherwise(f)
        cond = label == F.lit(c)
        expr = F.when(cond, f) if expr is None else expr.when(cond, f)
    return expr.cast("int")
