"""Streaming views of the play table: weekly efficiency, per-game counts and
continuous ingest.

Plays are read from a landing folder as they arrive. Re-delivered copies are
dropped with streaming de-duplication on play_id, whose state lives in the
checkpoint, so a copy arriving many batches later still counts once; no
watermark is set, so no play is ever dropped for lateness. Per-game counts keep
the play_ids of each game in one state row instead, so a batch looks up its
games and not every play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchcast import presets
from matchcast.functions.columns import nan_to_null
from matchcast.plans.ingest import PLAY_COLUMNS, quarantine_reason
from matchcast.streaming.changelog import ChangelogTable
from matchcast.streaming.source import file_stream, start

TEAM_WEEK_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("season", T.IntegerType()), T.StructField("week", T.IntegerType()),
    T.StructField("epa", T.DoubleType()), T.StructField("n_plays", T.LongType())])
#: Files that a batch writes for one season, at most.
FILES = 8
GAME_COUNT_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("n_plays", T.LongType()),
    T.StructField("n_rush", T.LongType()), T.StructField("n_pass", T.LongType()),
    T.StructField("first_loaded_at", T.TimestampType()),
    T.StructField("last_loaded_at", T.TimestampType())])


def play_stream(spark: SparkSession, landing: str, schema: T.StructType,
                batch_bytes: int = 2**30) -> DataFrame:
    """Plays arriving as Parquet files in `landing`, oldest files first."""
    return file_stream(spark, landing, schema, batch_bytes)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return start(w, df.sparkSession, available_now)


# ----------------------------------------------------- weekly efficiency

def team_week_epa_updates(plays: DataFrame) -> DataFrame:
    """Running per-(series, team, week) sums of the de-duplicated plays."""
    p = plays.select("play_id", "season", "week", "posteam", "defteam", "rush_attempt",
                     "pass_attempt", nan_to_null("epa").alias("epa")).dropDuplicates(["play_id"])
    entries = F.array(*[
        F.when((F.col(flg) == 1) & F.col(team).isNotNull(),
               F.struct(F.lit(name).alias("series"), F.col(team).alias("team")))
        for name, flg, team in presets.EPA_SERIES])
    x = p.select("season", "week", "epa", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return (x.groupBy(F.col("e.series").alias("series"), F.col("e.team").alias("team"), "season", "week")
            .agg(F.sum("epa").alias("_sum"), F.count("epa").alias("_n_epa"),
                 F.count(F.lit(1)).alias("n_plays")))


def start_team_week_epa(plays: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the team-week efficiency table current; each batch writes the
    team-weeks it changed."""
    log = ChangelogTable(table, ["series", "team", "season", "week"], TEAM_WEEK_SCHEMA)

    def sink(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("epa", F.col("_sum") / F.when(F.col("_n_epa") > 0, F.col("_n_epa")))
        log.write_batch(out, batch_id)

    return _start(team_week_epa_updates(plays), "update", sink, checkpoint, available_now)


def read_team_week_epa(spark: SparkSession, table: str) -> DataFrame:
    return ChangelogTable(table, ["series", "team", "season", "week"], TEAM_WEEK_SCHEMA).current(spark)


# -------------------------------------------------------- per-game counts

def game_count_updates(plays: DataFrame) -> DataFrame:
    """Counts of each game's distinct plays, and its first and last load time."""
    def distinct_plays(kind=None):
        return F.size(F.collect_set("play_id" if kind is None else F.when(F.col(kind) == 1, F.col("play_id")))).cast("long")

    return plays.groupBy("game_id").agg(
        distinct_plays().alias("n_plays"), distinct_plays("rush_attempt").alias("n_rush"),
        distinct_plays("pass_attempt").alias("n_pass"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))


def start_game_play_counts(plays: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    log = ChangelogTable(table, ["game_id"], GAME_COUNT_SCHEMA)
    return _start(game_count_updates(plays), "update", log.write_batch, checkpoint, available_now)


def read_game_play_counts(spark: SparkSession, table: str) -> DataFrame:
    return ChangelogTable(table, ["game_id"], GAME_COUNT_SCHEMA).current(spark)


# -------------------------------------------------------- continuous ingest

def start_play_ingest(plays: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Append clean plays to the season-partitioned table and rejected plays
    to the quarantine, each play once. The file sinks commit every batch in
    their own log, so a replayed batch is never written twice."""
    tagged = plays.withColumn("reason", quarantine_reason(plays))
    clean = (tagged.filter(F.col("reason").isNull()).drop("reason")
             .withColumn("epa", nan_to_null("epa")).dropDuplicates(["play_id"]))
    bad = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["play_id"]) \
                .withColumn("season_part", F.coalesce(F.col("season"), F.lit(-1)))
    queries = []
    for df, path, part, name in ((clean, table, "season", "clean"),
                                 (bad, quarantine, "season_part", "quarantine")):
        # else every task of the de-duplication writes a file for each season
        df = df.repartition(part, F.pmod("play_id", F.lit(FILES)))
        w = (df.writeStream.format("parquet").outputMode("append").partitionBy(part)
             .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(start(w, plays.sparkSession, available_now))
    return queries


def read_clean_plays(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(*PLAY_COLUMNS)
