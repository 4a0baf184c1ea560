"""Streaming line corrections: the latest correction per game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchcast.streaming.changelog import ChangelogTable
from matchcast.streaming.source import file_stream, start

KEY = ["schedule_date", "team_home", "team_away"]
LATEST_LINE_SCHEMA = T.StructType([
    T.StructField("schedule_date", T.DateType()), T.StructField("team_home", T.StringType()),
    T.StructField("team_away", T.StringType()), T.StructField("home_team_spread", T.DoubleType()),
    T.StructField("over_under_line", T.DoubleType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("n_versions", T.LongType())])


def correction_stream(spark: SparkSession, landing: str, schema: T.StructType,
                      batch_bytes: int = 2**30) -> DataFrame:
    """Corrections arriving as Parquet files in `landing`, oldest files first."""
    return file_stream(spark, landing, schema, batch_bytes)


def latest_line_updates(corrections: DataFrame) -> DataFrame:
    """Per game, the correction with the latest updated_at (ties: largest
    spread, then largest total, NULL lowest) and the number of versions.
    A correction arriving after a later one never replaces it."""
    c = corrections.select(*KEY, "home_team_spread", "over_under_line", "updated_at") \
                   .dropDuplicates([*KEY, "updated_at"])
    order = F.struct("updated_at", "home_team_spread", "over_under_line")
    row = F.struct("home_team_spread", "over_under_line", "updated_at")
    g = c.groupBy(*KEY).agg(F.max_by(row, order).alias("_r"), F.count(F.lit(1)).alias("n_versions"))
    return g.select(*KEY, "_r.home_team_spread", "_r.over_under_line", "_r.updated_at", "n_versions")


def start_latest_lines(corrections: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    log = ChangelogTable(table, KEY, LATEST_LINE_SCHEMA)
    w = (latest_line_updates(corrections).writeStream.outputMode("update")
         .foreachBatch(log.write_batch).option("checkpointLocation", checkpoint))
    return start(w, corrections.sparkSession, available_now)


def read_latest_lines(spark: SparkSession, table: str) -> DataFrame:
    return ChangelogTable(table, KEY, LATEST_LINE_SCHEMA).current(spark)
