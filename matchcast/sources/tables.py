"""The input catalogue: one Parquet dataset per table, checked on read.

Each table is read lazily; the check compares the declared columns and types
with the file schema (metadata only, no data is scanned), so column pruning
and predicate pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampType(), T.BooleanType()

_DVOA = ["total_dvoa", "weighted_dvoa", "off_dvoa", "off_weighted_dvoa",
         "def_dvoa", "def_weighted_dvoa", "st_dvoa", "st_weighted_dvoa"]

# Columns each table must carry, with their types. Extra columns are allowed.
TABLE_SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "team_names": {"team_name": _S, "team_id": _S},
    "schedule": {
        "schedule_date": _DATE, "schedule_season": _I, "schedule_week": _S,
        "team_home": _S, "team_away": _S,
    },
    "ratings": {
        "date": _DATE, "season": _I, "neutral": _I, "playoff": _S,
        "team1": _S, "team2": _S, "elo1_pre": _D, "elo2_pre": _D,
        "qb1_value_pre": _D, "qb2_value_pre": _D, "qb1_adj": _D, "qb2_adj": _D,
        "score1": _I, "score2": _I,
    },
    "efficiency": {
        "season": _I, "week": _I, "team": _S, "w_l": _S,
        **{m: _D for m in _DVOA}, **{f"{m}_rank": _I for m in _DVOA},
    },
    "odds": {
        "schedule_date": _DATE, "schedule_season": _I, "schedule_week": _S,
        "team_home": _S, "team_away": _S, "team_favorite_id": _S,
        "spread_favorite": _D, "over_under_line": _D,
    },
    "odds_updates": {
        "schedule_date": _DATE, "team_home": _S, "team_away": _S,
        "home_team_spread": _D, "over_under_line": _D, "updated_at": _TS,
    },
    "plays": {
        "play_id": _L, "game_id": _S, "season": _I, "week": _I,
        "season_type": _S, "game_date": _DATE, "home_team": _S, "away_team": _S,
        "posteam": _S, "defteam": _S, "play_type": _S, "rush_attempt": _I,
        "pass_attempt": _I, "epa": _D, "desc": _S, "loaded_at": _TS,
    },
}

# Columns that identify a row: rows equal on them are copies of one another.
TABLE_KEYS: dict[str, list[str]] = {
    "team_names": ["team_name"],
    "schedule": ["schedule_date", "team_home", "team_away"],
    "ratings": ["date", "team1", "team2"],
    "efficiency": ["season", "week", "team"],
    "odds": ["schedule_date", "team_home", "team_away"],
    "odds_updates": ["schedule_date", "team_home", "team_away", "updated_at"],
    "plays": ["play_id"],
}


class SchemaError(ValueError):
    """An input lacks a required column or carries it with another type."""


def check_columns(df: DataFrame, required: dict[str, T.DataType], name: str) -> DataFrame:
    """Fail unless every required column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaError(f"{name}: missing columns {missing}")
    wrong = {c: (actual[c].simpleString(), t.simpleString())
             for c, t in required.items() if actual[c] != t}
    if wrong:
        raise SchemaError(f"{name}: wrong types (found, expected) {wrong}")
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from `folder` and check its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_columns(df, TABLE_SCHEMAS.get(name, {}), name)


class Tables:
    """Lazily read, schema-checked input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def memo(self, key: str, build):
        """A derived result built once per catalogue (for example a written
        feature table shared by several models)."""
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    @cached_property
    def team_names(self) -> DataFrame:
        return self.read("team_names")

    @cached_property
    def schedule(self) -> DataFrame:
        return self.read("schedule")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @cached_property
    def efficiency(self) -> DataFrame:
        return self.read("efficiency")

    @cached_property
    def odds(self) -> DataFrame:
        return self.read("odds")

    @cached_property
    def odds_updates(self) -> DataFrame:
        return self.read("odds_updates")

    @cached_property
    def plays(self) -> DataFrame:
        return self.read("plays")
