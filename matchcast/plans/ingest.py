"""Loading jobs: the clean play table and the exported game table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import nan_to_null
from matchcast.plans.base import plan
from matchcast.plans.games import GAME_KEY, game_feature_table
from matchcast.sources.files import EXACT_CSV_READ, read_csv, read_layouts, write_csv
from matchcast.sources.sinks import read_if_exists, replace_table
from matchcast.sources.tables import TABLE_SCHEMAS, Tables
from matchcast.workspace import checkpoint_root, work_path

PLAY_COLUMNS = ["play_id", "game_id", "season", "week", "posteam", "defteam", "play_type",
                "rush_attempt", "pass_attempt", "epa", "desc", "loaded_at"]


def quarantine_reason(df: DataFrame) -> F.Column:
    """Why a raw play cannot be loaded, or NULL when it can."""
    def bad_flag(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
    return (F.when(F.col("game_id").isNull(), F.lit("missing game_id"))
            .when(F.col("season").isNull(), F.lit("missing season"))
            .when(F.col("week").isNull(), F.lit("missing week"))
            .when(bad_flag("rush_attempt"), F.lit("rush_attempt not 0, 1 or NULL"))
            .when(bad_flag("pass_attempt"), F.lit("pass_attempt not 0, 1 or NULL")))


def split_plays(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean plays, quarantined plays with a reason).

    Clean plays keep every column and value except that a NaN epa becomes
    NULL; exact copies are kept once."""
    tagged = raw.withColumn("_reason", quarantine_reason(raw))
    clean = (tagged.filter(F.col("_reason").isNull()).drop("_reason")
             .withColumn("epa", nan_to_null("epa")).distinct())
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason") \
                       .distinct()
    return clean, quarantine


def ingest_plays(raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write clean plays partitioned by season, replacing only the seasons
    present in `raw`, and the quarantined rows with their reasons. Rows
    quarantined before stay only for seasons that `raw` does not touch."""
    clean, bad = split_plays(raw)
    before = read_if_exists(raw.sparkSession, quarantine)
    if before is not None:
        checkpoint_root(raw.sparkSession)
        loaded = raw.select(F.col("season").alias("_season")).distinct()
        kept = before.join(loaded, F.col("season").eqNullSafe(F.col("_season")), "left_anti")
        bad = bad.unionByName(kept.select(*bad.columns).checkpoint())
    replace_table(bad, quarantine)
    return replace_table(clean, table, partition_by=["season"])


def load_season_files(spark: SparkSession, paths: Sequence[str], fmt: str = "csv") -> DataFrame:
    """The plays of files that hold a season each, every row as often as it
    comes. Columns are matched by name and NULL where a file lacks them; a NaN
    epa becomes NULL. CSV files are read as `EXACT_CSV_WRITE` writes them."""
    known = TABLE_SCHEMAS["plays"]
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField(c, kind) for c, kind in known.items()]))
    plays = read_layouts(spark, paths, fmt, **(EXACT_CSV_READ if fmt == "csv" else {}))
    plays = plays.withColumns({c: (F.col(c) if c in plays.columns else F.lit(None)).cast(kind) for c, kind in known.items()})
    return plays.withColumn("epa", nan_to_null("epa"))


def ingest_season_files(spark: SparkSession, paths: Sequence[str], table: str, quarantine: str,
                        fmt: str = "parquet") -> DataFrame:
    """Load season files into the clean play table (see `ingest_plays`)."""
    return ingest_plays(load_season_files(spark, paths, fmt), table, quarantine)


@plan
def play_quarantine(t: Tables) -> DataFrame:
    """Raw plays the clean play table rejects, with the reason."""
    _, bad = split_plays(t.plays)
    return bad.select(*PLAY_COLUMNS, "reason")


@plan
def play_ingest(t: Tables) -> DataFrame:
    """Load the raw plays into the season-partitioned clean play table."""
    table = work_path(t.spark, t.folder, "plays_clean")
    quarantine = work_path(t.spark, t.folder, "plays_quarantine")
    written = ingest_plays(t.plays, table, quarantine)
    return written.select(*PLAY_COLUMNS)


GAME_TABLE_SCHEMA = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("schedule_date", T.DateType()), ("schedule_season", T.IntegerType()),
        ("schedule_week", T.IntegerType()), ("season_week", T.StringType()),
        ("team_home_id", T.StringType()), ("team_away_id", T.StringType()),
        ("score_home", T.IntegerType()), ("score_away", T.IntegerType()), ("total", T.IntegerType()),
        ("home_team_win", T.IntegerType()),
        *[(c, T.DoubleType()) for c in ["elo_home_pre", "elo_away_pre", "matchup_h_a_delta_elo_pre",
                                         "home_qb_value_pre", "away_qb_value_pre",
                                         "matchup_h_a_delta_qb_value_pre", "home_qb_adj", "away_qb_adj",
                                         "matchup_h_a_delta_qb_adj", "score_home_ewma", "score_away_ewma"]],
        *[(c, T.IntegerType()) for c in ["home_wins", "away_wins", "matchup_h_a_delta_wins",
                                          "home_losses", "away_losses", "matchup_h_a_delta_losses"]],
        *[(f"{p}_{m}_wght_dvoa" if p != "d" else f"matchup_h_a_delta_{m}_wght_dvoa", T.DoubleType())
          for m in ("tot", "off", "def", "st") for p in ("h", "a", "d")],
        ("over_under_line", T.DoubleType()), ("under_cover", T.IntegerType()),
        ("home_team_spread", T.DoubleType()), ("home_cover", T.IntegerType()),
    ]])


class RoundTripError(RuntimeError):
    """The re-read export does not hold the rows that were written."""


def export_game_table(df: DataFrame, path: str) -> DataFrame:
    """Write the game table as headed CSV and read it back with the declared
    schema; fails if the row counts differ. The rows are counted as they are
    written, so the table is computed once."""
    spark: SparkSession = df.sparkSession
    counted = Observation()
    write_csv(df.observe(counted, F.count(F.lit(1)).alias("rows")), path)
    back = read_csv(spark, path, GAME_TABLE_SCHEMA)
    written, read = counted.get["rows"], back.count()
    if written != read:
        raise RoundTripError(f"wrote {written} rows, read back {read}")
    return back


@plan
def game_table_export(t: Tables) -> DataFrame:
    """The game table after a CSV round trip (a narrow view of it)."""
    g = game_feature_table(t)
    path = work_path(t.spark, t.folder, "game_table_csv")
    back = export_game_table(g, path)
    return back.select(*GAME_KEY, "season_week", "over_under_line", "home_team_spread")
