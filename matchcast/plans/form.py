"""Play-level form: weekly efficiency per team, smoothed with a dynamic span.

The play table is the only large input. It is scanned once, pruned to seven
columns, de-duplicated on play_id (a uniform hash shuffle, so the hot team
that takes part in a tenth of all plays does not concentrate in one task),
fanned out into the four series and partially aggregated before the shuffle
on (series, team, season, week). Everything after that is per-team-week and
bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.functions.columns import nan_to_null
from matchcast.operators.grouped import earlier_means, grouped_transform
from matchcast.operators.relational import attach_sides, drop_copies, pair_deltas
from matchcast.operators.series import (dynamic_span_mean, forecast_horizon as _horizon, lag_value,
                                        period_code)
from matchcast.plans.base import plan
from matchcast.plans.games import GAME_KEY, game_feature_table
from matchcast.sources.sinks import replace_table
from matchcast.sources.tables import TABLE_KEYS, Tables
from matchcast.workspace import checkpoint_root, work_path

SERIES = [name for name, _, _ in presets.EPA_SERIES]
FORM_COLUMNS = [f"ewma_dynamic_window_{s}" for s in SERIES]


def clean_plays(t: Tables, columns: list[str]) -> DataFrame:
    """The play table cut to `columns`, one row per play (copies removed)."""
    cols = list(dict.fromkeys(["play_id", *columns]))
    return drop_copies(t.plays.select(*cols), TABLE_KEYS["plays"])


def series_plays(t: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (series, play): rushing or passing, offence or defence.

    Plays with a NULL flag count as neither; plays without a team are
    dropped. NaN efficiency becomes NULL. `extra` columns come along.
    """
    p = clean_plays(t, ["season", "week", "posteam", "defteam", "rush_attempt",
                        "pass_attempt", "epa", *extra])
    entries = F.array(*[
        F.when((F.col(flg) == 1) & F.col(team).isNotNull(),
               F.struct(F.lit(name).alias("series"), F.col(team).alias("team")))
        for name, flg, team in presets.EPA_SERIES])
    x = p.select("season", "week", nan_to_null("epa").alias("epa"), *extra,
                 F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return x.select("e.series", "e.team", "season", "week", "epa", *extra)


@plan
def team_week_epa(t: Tables) -> DataFrame:
    """Mean expected points added per series, team and week, and play count."""
    return (series_plays(t).groupBy("series", "team", "season", "week")
            .agg(F.avg("epa").alias("epa"), F.count(F.lit(1)).alias("n_plays")))


@plan
def forecast_horizon(t: Tables) -> DataFrame:
    """Per series, the shared week to forecast; per active team, its last
    completed week in the series' latest season."""
    h = _horizon(team_week_epa(t), ["series"], "team")
    return h.select("series", "team", "current_season", "last_week", "forecast_week")


def weekly_epa_table(t: Tables) -> DataFrame:
    """team_week_epa checkpointed once per catalogue.

    The horizon rows and the series themselves both derive from it; without
    the checkpoint each branch would rescan and re-aggregate the plays. The
    table is small next to the plays (one row per series, team and week).
    """
    def build():
        checkpoint_root(t.spark)
        return team_week_epa(t).checkpoint(eager=True)
    return t.memo("team_week_epa", build)


def _with_horizon_rows(t: Tables) -> DataFrame:
    twe = weekly_epa_table(t).select("series", "team", "season", "week", "epa")
    h = _horizon(twe, ["series"], "team")
    extra = h.select("series", "team", F.col("current_season").alias("season"),
                     F.col("forecast_week").alias("week"), F.lit(None).cast("double").alias("epa"))
    return twe.unionByName(extra)


@plan
def dynamic_span_epa(t: Tables) -> DataFrame:
    """Per series and team, an exponentially weighted mean of earlier weekly
    efficiency whose span is the week number (floored at 10), plus one
    forecast-week row per active team."""
    rows = _with_horizon_rows(t).repartition("series", "team")
    key, order = ["series", "team"], ["season", "week"]
    rows = lag_value(rows, key, order, "epa", "epa_shifted")
    rows = rows.withColumn("span", F.greatest(F.col("week"), F.lit(presets.SPAN_FLOOR)))
    rows = dynamic_span_mean(rows, key, order, "epa_shifted", F.col("span"), None, "ewma_dynamic_window")
    return rows.select("series", "team", "season", "week", "epa", "epa_shifted", "span",
                       "ewma_dynamic_window")


def recode(c, mapping: dict[str, str]):
    out = F.col(c)
    for old, new in mapping.items():
        out = F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(out)
    return out


@plan
def team_form_series(t: Tables) -> DataFrame:
    """Per team and week, the four smoothed efficiency values; a team-week
    missing any of the four series is absent."""
    d = dynamic_span_epa(t)
    wide = d.groupBy("team", "season", "week").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("series") == s, F.col("ewma_dynamic_window"))).alias(c)
          for s, c in zip(SERIES, FORM_COLUMNS)])
    wide = wide.filter(F.col("_n") == len(SERIES)).drop("_n")
    wide = wide.withColumn("team", recode("team", presets.TEAM_CODE_FIXES))
    return wide.select("team", "season", "week", *FORM_COLUMNS)


def write_team_form(spark, folder: str, path: str | None = None) -> DataFrame:
    """Build and store the team form table (a rerun replaces it)."""
    path = path or work_path(spark, folder, "team_form")
    return replace_table(team_form_series(spark, folder), path, ["team", "season", "week"])


@plan
def top_form_teams_next_week(t: Tables, k: int = 5) -> DataFrame:
    """For the coming week, the k teams with the highest smoothed form in
    each series (ties by team code)."""
    d = dynamic_span_epa(t)
    code = period_code("season", "week")
    latest = d.groupBy("series").agg(F.max(code).alias("_m"))
    # the forecast row of every team sits at its series' latest (season, week)
    f = (d.join(latest, "series")
         .filter((code == F.col("_m")) & F.col("ewma_dynamic_window").isNotNull()))
    w = Window.partitionBy("series").orderBy(F.col("ewma_dynamic_window").desc(), F.col("team").asc())
    r = f.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("series", F.col("rank").cast("int"), "team",
                    F.col("ewma_dynamic_window").alias("value"))


def rushing_and_passing(t: Tables, columns: list[str]) -> DataFrame:
    """Rushing and passing plays of a known offence, each once, with NaN efficiency made NULL."""
    p = clean_plays(t, ["posteam", "rush_attempt", "pass_attempt", "epa", *columns])
    own = F.col("posteam").isNotNull() & ((F.col("rush_attempt") == 1) | (F.col("pass_attempt") == 1))
    return p.filter(own).withColumn("epa", nan_to_null("epa"))


@plan
def play_form(t: Tables) -> DataFrame:
    """Each offence's form before every play: an exponentially weighted mean
    of the efficiency of all its earlier plays, across seasons. The span is
    the week number (floored at 10), as in the weekly series."""
    plays = rushing_and_passing(t, ["season", "week", "game_date", "game_id", "game_seconds_remaining"])
    plays = plays.withColumn("span", F.greatest(F.col("week"), F.lit(presets.SPAN_FLOOR)))
    spans = [r[0] for r in t.plays.select(F.greatest(F.col("week"), F.lit(presets.SPAN_FLOOR))).distinct().collect()]
    order = ["season", "week", "game_date", "game_id", F.col("game_seconds_remaining").desc(), "play_id"]
    done = grouped_transform(plays, ["posteam"], order, earlier_means(spans or [presets.SPAN_FLOOR], "epa", "span"),
                             "position bigint, value double")
    return done.select("posteam", "play_id", "position", "value")


FORM_SIDE_COLUMNS = [f"{c}_{side}" for side in ("home", "away") for c in FORM_COLUMNS]
FORM_DELTAS = [d for _, _, d in presets.FORM_PAIRS]


@plan
def matchup_form_features(t: Tables) -> DataFrame:
    """The game table with each side's four form values and four deltas."""
    games = game_feature_table(t)
    form = team_form_series(t)
    g = attach_sides(games, form, {"schedule_season": "season", "schedule_week": "week"},
                     "team", {"home": "team_home_id", "away": "team_away_id"},
                     {c: c + "_{side}" for c in FORM_COLUMNS})
    g = pair_deltas(g, presets.FORM_PAIRS)
    return g.select(*games.columns, *FORM_SIDE_COLUMNS, *FORM_DELTAS)


def write_matchup_features(spark, folder: str, path: str | None = None) -> DataFrame:
    """Build and store the feature table the three models read."""
    return store_matchup_features(Tables(spark, folder), path or work_path(spark, folder, "matchup_features"))


def store_matchup_features(t: Tables, path: str) -> DataFrame:
    """The feature table, written sorted to `path` and read back."""
    return replace_table(matchup_form_features(t), path, GAME_KEY)


@plan
def matchup_deltas(t: Tables) -> DataFrame:
    """The thirteen home-minus-away differences of every feature-table game."""
    m = matchup_form_features(t)
    deltas = [d for _, _, d in presets.GAME_PAIRS] + FORM_DELTAS
    return m.select(*GAME_KEY, *deltas)


def form_at_each_question(weeks: list[int]):
    """A transform over one team's arrivals and questions in order of time.

    An arrival adds plays (`n_plays`, `n_epa`, `total`) to the `week` of a series
    (`place` in SERIES); a question (`place` -1) is a game in its `week` and gets
    the smoothed form of all four series from the weeks before it, as they stand
    at that moment. `weeks` lists every week code that occurs, in order.
    """
    codes = np.array(weeks)

    def transform(pieces):
        held = np.zeros((3, len(SERIES), len(codes)))  # plays, plays with a value, and their sum
        for piece in pieces:
            place, week = piece["place"].to_numpy(), np.searchsorted(codes, piece["week"].to_numpy())
            adds = piece[["n_plays", "n_epa", "total"]].to_numpy(float).T
            span = piece["span"].to_numpy(float)
            found = np.full((len(piece), len(SERIES)), np.nan)
            done = 0
            for at in [*np.flatnonzero(place < 0).tolist(), len(piece)]:
                for k in range(3):
                    np.add.at(held[k], (place[done:at], week[done:at]), adds[k, done:at])
                done = at + 1
                if at == len(piece):
                    break
                for s in range(len(SERIES)):
                    plays, known, total = held[:, s, :week[at]]
                    seen = plays > 0
                    known, total = known[seen], total[seen]
                    weights = np.where(known > 0, ((span[at] - 1) / (span[at] + 1)) ** np.arange(len(known), 0, -1), 0)
                    if weights.any():
                        found[at, s] = (weights * total / np.maximum(known, 1)).sum() / weights.sum()
            yield pd.DataFrame(found, columns=FORM_COLUMNS)

    return transform


@plan
def form_as_known(t: Tables) -> DataFrame:
    """Each game's form values as they were known before its date.

    Uses only plays of earlier weeks that had arrived by the end of the day
    before (UTC), so a backtest never profits from plays that came in late.
    Each team's arrivals and games are read once, in order of time.
    """
    day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")
    place = F.array_position(F.array(*map(F.lit, SERIES)), F.col("series")).cast("int") - 1
    arrivals = (series_plays(t, ("loaded_at",))
                .groupBy(recode("team", presets.TEAM_CODE_FIXES).alias("team"), place.alias("place"),
                         period_code("season", "week").alias("week"), day.alias("day"))
                .agg(F.count(F.lit(1)).alias("n_plays"), F.count("epa").alias("n_epa"),
                     F.coalesce(F.sum("epa"), F.lit(0.0)).alias("total")))
    games = game_feature_table(t).select(*GAME_KEY, "schedule_season", "schedule_week")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"team_{side}_id").alias("team")) for side in ("home", "away")])
    questions = games.withColumn("_side", F.explode(sides)).select(
        *GAME_KEY, "_side.*", period_code("schedule_season", "schedule_week").alias("week"), F.unix_date("schedule_date").alias("day"),
        F.lit(-1).alias("place"), F.greatest(F.col("schedule_week"), F.lit(presets.SPAN_FLOOR)).alias("span"))
    # A few hundred weeks, whatever the number of teams.
    weeks = [r[0] for r in t.plays.select(period_code("season", "week")).distinct().collect()]
    rows = arrivals.unionByName(questions, allowMissingColumns=True)
    # What arrives on the day of a game comes after it.
    answered = grouped_transform(rows, ["team"], ["day", "place", "week"], form_at_each_question(sorted(weeks)),
                                 ", ".join(f"{c} double" for c in FORM_COLUMNS)).filter("place < 0")
    return answered.groupBy(*GAME_KEY).agg(*[
        F.max(F.when((F.col("side") == side) & ~F.isnan(c), F.col(c))).alias(f"{c}_{side}")
        for side in ("home", "away") for c in FORM_COLUMNS])
