"""Entity time series: moving averages, lags, blends and dynamic-span means.

A series is a long table with one row per (entity, period). Every operator
here is a window partitioned by the entity and ordered by the period, so one
hash exchange on the entity serves the whole chain; per-entity histories are
bounded by the calendar (seasons x weeks), not by the data volume.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast import presets


def _window(entity: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def moving_average(df: DataFrame, entity: Sequence[str], reset: Sequence[str],
                   order: Sequence[str], value: str, n: int, out: str) -> DataFrame:
    """Mean of the non-NULL values among the row and the n-1 rows before it,
    restarting whenever a `reset` column changes. NULL values take a slot but
    are not averaged; absent periods take none."""
    w = _window([*entity, *reset], order).rowsBetween(-(n - 1), Window.currentRow)
    return df.withColumn(out, F.avg(F.col(value)).over(w))


def lag_value(df: DataFrame, entity: Sequence[str], order: Sequence[str],
              value: str, out: str, offset: int = 1) -> DataFrame:
    """The value `offset` rows earlier in the entity's history (NULLs kept)."""
    return df.withColumn(out, F.lag(F.col(value), offset).over(_window(entity, order)))


def blended_score_forecast(df: DataFrame, entity: str, season: str, week: str,
                           value: str, alpha: float = presets.SCORE_ALPHA,
                           n: int = presets.SCORE_WINDOW, leak: bool = True) -> DataFrame:
    """Two-stage smoothed forecast of a per-period value.

    sma is the within-season moving average of n rows. Stage one blends the
    row's value with the previous row's sma, stage two with the previous
    row's stage one (a two-step blend, not a recursive average); both are
    rounded to two places, ties away from zero. The forecast is the previous
    row's stage two; with `leak` it falls back to the row's own stage one,
    which contains the row's own value. Lags run across seasons.
    """
    df = df.repartition(entity)
    df = moving_average(df, [entity], [season], [season, week], value, n, "sma")
    w = _window([entity], [season, week])
    x = F.col(value)
    df = df.withColumn("ewma_type1",
                       F.round(alpha * x + (1 - alpha) * F.lag("sma").over(w), 2))
    df = df.withColumn("ewma_type2",
                       F.round(alpha * x + (1 - alpha) * F.lag("ewma_type1").over(w), 2))
    prev2 = F.lag("ewma_type2").over(w)
    fc = F.coalesce(prev2, F.col("ewma_type1")) if leak else prev2
    return df.withColumn("score_forecast", fc)


def dynamic_span_mean(df: DataFrame, entity: Sequence[str], order: Sequence[str],
                      value: str, span: Column, spans: Sequence[int] | None, out: str,
                      block_rows: int | None = None) -> DataFrame:
    """Exponentially weighted mean of an entity's history, each row using its
    own span on the whole history up to and including itself.

    With r = (s-1)/(s+1) for the row's span s, row i gets
    sum_j r^(i-j) v_j / sum_j r^(i-j) over earlier-or-equal rows j whose v_j
    is not NULL (NULLs still count in the distance i-j); NULL if there is no
    such row. Since r^(i-j) = r^-j / r^-i, both sums are running sums of
    r^-j-weighted terms, one per distinct span (linear in the history, no
    pairwise expansion). The weights grow like r^-j, so they start anew in
    every block of `block_rows` positions (default: as many as cannot
    overflow), and a row adds the sums of the blocks before its own that still
    weigh in a double. A row without a value has the mean of the last row with
    one, as both of its sums shrink alike.
    `spans` lists every span value that `span` yields, and a row with any
    other span fails the job; None reads them from the rows first.
    """
    if spans is None:
        spans = [r[0] for r in df.select(span).distinct().collect()] or [2]
    spans = sorted(set(int(s) for s in spans))
    if not spans or spans[0] <= 1:
        raise ValueError("spans must be integers greater than 1")
    rates = [math.log((s + 1) / (s - 1)) for s in spans]
    size = min(block_rows or sys.maxsize, int(600 / max(rates)))

    w = _window(entity, order)
    df = df.withColumns({"_span": span, "_pos": F.row_number().over(w) - 1})
    df = df.withColumns({"_block": F.floor(F.col("_pos") / size).cast("int"), "_at": F.col("_pos") % size + 1})
    own = Window.partitionBy(*entity, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    blocks = Window.partitionBy(*entity).orderBy("_block")
    present = F.col(value).isNotNull()

    def total(term: Column, rate: float) -> Column:
        sums = F.sum(term).over(own)
        for k in range(1, math.ceil(40 / (size * rate)) + 1):  # e^-40 is below a double's precision
            earlier = F.sum(term).over(blocks.rangeBetween(-k, -k))
            sums += F.coalesce(earlier, F.lit(0.0)) * F.lit(math.exp(-k * size * rate))
        return sums

    means = []
    for rate in rates:
        weight = F.when(present, F.exp(F.col("_at") * F.lit(rate)))
        means.append(total(weight * F.col(value), rate) / total(weight, rate))
    df = df.withColumn("_means", F.when(present, F.array(*means)))
    latest = F.last("_means", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    place = F.array_position(F.array(*map(F.lit, spans)), F.col("_span").cast("int"))
    df = df.withColumns({"_means": latest, "_place": place.cast("int")})
    unlisted = F.raise_error(F.concat(F.lit("span not listed: "), F.col("_span").cast("string")))
    return (df.withColumn(out, F.when(F.col("_place") > 0, F.get("_means", F.col("_place") - 1))
                          .otherwise(unlisted.cast("double")))
            .drop("_span", "_pos", "_block", "_at", "_means", "_place"))


def period_code(season: str, week: str) -> Column:
    """(season, week) as one orderable integer: season * 1000 + week."""
    return F.col(season).cast("long") * 1000 + F.col(week)


def forecast_horizon(series: DataFrame, group: Sequence[str], entity: str,
                     season: str = "season", week: str = "week") -> DataFrame:
    """The shared next period of each series group, and each entity's last
    period in the group's latest season.

    Returns one row per (group, entity) active in the latest season with
    current_season, last_week and forecast_week. The group-level table has one
    row per group, so joining it back is cheap at any scale.
    """
    # the latest (season, week) as one integer keeps this a hash aggregate
    latest = (series.groupBy(*group)
              .agg(F.max(period_code(season, week)).alias("_m"))
              .select(*group, (F.col("_m") / 1000).cast("int").alias("current_season"),
                      (F.col("_m") % 1000 + 1).cast("int").alias("forecast_week")))
    return (series.join(latest, list(group))
            .filter(F.col(season) == F.col("current_season"))
            .groupBy(*group, entity)
            .agg(F.first("current_season").alias("current_season"),
                 F.max(week).alias("last_week"),
                 F.first("forecast_week").alias("forecast_week")))
