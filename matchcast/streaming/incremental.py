"""Incremental refresh of the stored team form after each load of plays.

State lives in one folder:

- `marks/`: an append-only log of committed runs (version, high mark);
- `v=<n>/weekly`: per (series, team, season, week) sums of efficiency;
- `v=<n>/series`: the smoothed series rows (with forecast-week rows);
- `v=<n>/form`: the team form table.

A run reads only plays loaded after the last high mark, folds them into the
weekly sums, and recomputes the smoothed history of the (series, team)
pairs they touch; pairs whose forecast week moved are recomputed too, every
other row is carried over as it was. A run writes version n+1 completely and
commits it by appending one row to `marks/` last, so a run interrupted
midway leaves the committed state untouched and can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast import presets
from matchcast.functions.columns import nan_to_null
from matchcast.operators.series import dynamic_span_mean, forecast_horizon, lag_value
from matchcast.plans.form import FORM_COLUMNS, SERIES, recode
from matchcast.sources.sinks import overwrite_parquet, read_if_exists

MARK_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                            T.StructField("high_mark", T.TimestampType())])
WEEKLY_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("season", T.IntegerType()), T.StructField("week", T.IntegerType()),
    T.StructField("sum_epa", T.DoubleType()), T.StructField("n_epa", T.LongType()),
    T.StructField("n_plays", T.LongType())])


def _weekly_delta(plays: DataFrame) -> DataFrame:
    p = plays.select("play_id", "season", "week", "posteam", "defteam", "rush_attempt",
                     "pass_attempt", nan_to_null("epa").alias("epa")).distinct()
    entries = F.array(*[
        F.when((F.col(flg) == 1) & F.col(team).isNotNull(),
               F.struct(F.lit(name).alias("series"), F.col(team).alias("team")))
        for name, flg, team in presets.EPA_SERIES])
    x = p.select("season", "week", "epa", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return (x.groupBy(F.col("e.series").alias("series"), F.col("e.team").alias("team"), "season", "week")
            .agg(F.sum("epa").alias("sum_epa"), F.count("epa").alias("n_epa"),
                 F.count(F.lit(1)).alias("n_plays")))


def _smooth(weekly: DataFrame, horizon: DataFrame) -> DataFrame:
    rows = weekly.select("series", "team", "season", "week",
                         (F.col("sum_epa") / F.when(F.col("n_epa") > 0, F.col("n_epa"))).alias("epa"))
    extra = horizon.select("series", "team", F.col("current_season").alias("season"),
                           F.col("forecast_week").alias("week"), F.lit(None).cast("double").alias("epa"))
    rows = rows.unionByName(extra).repartition("series", "team")
    rows = lag_value(rows, ["series", "team"], ["season", "week"], "epa", "epa_shifted")
    span = F.greatest(F.col("week"), F.lit(presets.SPAN_FLOOR))
    return dynamic_span_mean(rows, ["series", "team"], ["season", "week"], "epa_shifted", span,
                             None, "ewma_dynamic_window")


def _pivot(series: DataFrame) -> DataFrame:
    wide = series.groupBy("team", "season", "week").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("series") == s, F.col("ewma_dynamic_window"))).alias(c)
          for s, c in zip(SERIES, FORM_COLUMNS)])
    wide = wide.filter(F.col("_n") == len(SERIES)).drop("_n")
    return wide.withColumn("team", recode("team", presets.TEAM_CODE_FIXES)) \
               .select("team", "season", "week", *FORM_COLUMNS)


def committed(spark: SparkSession, root: str) -> tuple[int, object]:
    """(version, high mark) of the last committed run; (0, None) if none."""
    # the folder holds no file yet if the first run stopped during its commit
    marks = read_if_exists(spark, f"{root}/marks", MARK_SCHEMA)
    if marks is None:
        return 0, None
    row = marks.orderBy(F.col("version").desc()).first()
    return (0, None) if row is None else (row["version"], row["high_mark"])


def read_form(spark: SparkSession, root: str) -> DataFrame | None:
    version, _ = committed(spark, root)
    return None if version == 0 else spark.read.parquet(f"{root}/v={version}/form")


def refresh_form(spark: SparkSession, plays: DataFrame, root: str, until=None) -> DataFrame | None:
    """Fold plays loaded after the stored high mark (and, if given, up to
    `until`) into the stored form; returns the committed form table."""
    version, mark = committed(spark, root)
    new = plays if mark is None else plays.filter(F.col("loaded_at") > F.lit(mark))
    if until is not None:
        new = new.filter(F.col("loaded_at") <= F.lit(until))
    new = new.select("play_id", "season", "week", "posteam", "defteam", "rush_attempt",
                     "pass_attempt", "epa", "loaded_at")
    top = new.agg(F.max("loaded_at").alias("m")).first()["m"]
    if top is None:
        return read_form(spark, root)
    nxt = version + 1
    base = f"{root}/v={nxt}"
    delta = _weekly_delta(new)

    if version == 0:
        weekly = delta
    else:
        old = spark.read.schema(WEEKLY_SCHEMA).parquet(f"{root}/v={version}/weekly")
        key = ["series", "team", "season", "week"]
        d = delta.withColumnsRenamed({"sum_epa": "_s", "n_epa": "_e", "n_plays": "_p"})
        j = old.join(d, key, "full")
        weekly = j.select(*key,
                          (F.when(F.col("sum_epa").isNull() & F.col("_s").isNull(), F.lit(None))
                           .otherwise(F.coalesce("sum_epa", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))))
                          .alias("sum_epa"),
                          (F.coalesce("n_epa", F.lit(0)) + F.coalesce("_e", F.lit(0))).alias("n_epa"),
                          (F.coalesce("n_plays", F.lit(0)) + F.coalesce("_p", F.lit(0))).alias("n_plays"))
    overwrite_parquet(weekly, f"{base}/weekly")
    weekly = spark.read.schema(WEEKLY_SCHEMA).parquet(f"{base}/weekly")
    horizon = forecast_horizon(weekly, ["series"], "team")

    if version == 0:
        series = _smooth(weekly, horizon)
    else:
        old_series = spark.read.parquet(f"{root}/v={version}/series")
        old_weekly = spark.read.schema(WEEKLY_SCHEMA).parquet(f"{root}/v={version}/weekly")
        old_h = forecast_horizon(old_weekly, ["series"], "team").select(
            "series", F.col("current_season").alias("_cs"), F.col("forecast_week").alias("_fw")).distinct()
        new_h = horizon.select("series", "current_season", "forecast_week").distinct()
        moved = (new_h.join(old_h, "series", "full")
                 .filter(~F.col("current_season").eqNullSafe(F.col("_cs"))
                         | ~F.col("forecast_week").eqNullSafe(F.col("_fw"))).select("series"))
        touched = delta.select("series", "team").distinct().unionByName(
            weekly.join(moved, "series", "left_semi").select("series", "team").distinct()).distinct()
        redo = _smooth(weekly.join(touched, ["series", "team"], "left_semi"),
                       horizon.join(touched, ["series", "team"], "left_semi"))
        keep = old_series.join(touched, ["series", "team"], "left_anti")
        series = keep.unionByName(redo.select(*keep.columns))
    overwrite_parquet(series, f"{base}/series")
    series = spark.read.parquet(f"{base}/series")
    overwrite_parquet(_pivot(series), f"{base}/form")
    # commit: one appended row makes version nxt current
    spark.createDataFrame([(nxt, top)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/marks")
    return spark.read.parquet(f"{base}/form")
