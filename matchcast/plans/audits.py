"""Input audits: row counts and copies, unresolved names, play coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast import presets
from matchcast.operators.relational import drop_copies
from matchcast.plans.base import plan
from matchcast.plans.games import game_results
from matchcast.sources.tables import TABLE_KEYS, Tables

AUDITED_TABLES = ["team_names", "schedule", "ratings", "efficiency", "odds", "odds_updates", "plays"]


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 128-bit fingerprint of every column of a row (two salted 64-bit
    hashes). NULLs are marked so (NULL, x) and (x, NULL) differ, NaN is one
    value and -0.0 equals 0.0, as in DISTINCT. Counting distinct
    fingerprints counts distinct rows while shuffling 16 bytes per row
    instead of the row; a collision among 10^12 rows has probability under
    10^-14."""
    cols, marks = [], []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan")).cast(f.dataType)).otherwise(c + F.lit(0.0).cast(f.dataType))
        cols.append(c)
        marks.append(F.col(f.name).isNull())
    return F.struct(F.xxhash64(*cols, *marks).alias("h1"),
                    F.xxhash64(F.lit("matchcast"), *cols, *marks).alias("h2"))


@plan
def input_quality_report(t: Tables) -> DataFrame:
    """Rows, distinct rows and repeated rows of every input table. Reading a
    table checks its required columns and fails the run if one is missing."""
    parts = []
    for name in AUDITED_TABLES:
        df = getattr(t, name)
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row_fingerprint(df)).alias("n_distinct_rows"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct_rows"))


@plan
def unresolved_team_names(t: Tables) -> DataFrame:
    """Team names in schedules and odds that match no entry of the name map,
    with the number of distinct rows using each."""
    names = t.team_names.select("team_name")
    parts = []
    for source in ("schedule", "odds"):
        # rows equal on (date, home, away) are copies, so the key picks out distinct rows
        df = (getattr(t, source).filter(F.col("schedule_season") >= presets.FIRST_SEASON)
              .select("schedule_date", "team_home", "team_away").distinct())
        # one entry per row and name: a row naming the team on both sides counts once
        used = df.select(F.explode(F.array_distinct(F.array("team_home", "team_away")))
                         .alias("team_name")).filter(F.col("team_name").isNotNull())
        unknown = used.join(names, "team_name", "left_anti")
        parts.append(unknown.groupBy("team_name").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(source).alias("source"), "team_name", "n_rows"))
    return parts[0].unionByName(parts[1])


@plan
def play_game_reconciliation(t: Tables) -> DataFrame:
    """Games with plays but no scheduled game, and played scheduled games
    without plays, matched on date and team codes."""
    plays = (drop_copies(t.plays.select("play_id", "game_date", "home_team", "away_team"),
                         TABLE_KEYS["plays"])
             .groupBy(F.col("game_date").alias("schedule_date"), F.col("home_team").alias("team_home_id"),
                      F.col("away_team").alias("team_away_id"))
             .agg(F.count(F.lit(1)).alias("n_plays")))
    key = ["schedule_date", "team_home_id", "team_away_id"]
    played = (game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull()
                                     & F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
              .select(*key).distinct().withColumn("_sched", F.lit(True)))
    j = played.join(plays, key, "full")
    only = j.filter(F.col("_sched").isNull() | F.col("n_plays").isNull())
    return only.select(*key, F.col("_sched").isNotNull().alias("in_schedule"),
                       F.coalesce("n_plays", F.lit(0).cast(T.LongType())).alias("n_plays"))
