"""The game table: schedules, results, lines, records and score forecasts.

One lazy plan joins six inputs into one row per game. Inputs are first cut
to the columns they contribute and de-duplicated on the key they promise, so
every join is an equi-join on small, unique right sides; the planner picks a
broadcast only when a side measures under the broadcast threshold and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.functions import football as fb
from matchcast.operators.relational import (attach_sides, drop_copies, latest_by,
                                            one_per_key, pair_deltas, resolve_ids)
from matchcast.operators.series import blended_score_forecast
from matchcast.plans.base import plan
from matchcast.sources.sinks import read_latest, replace_table, write_next
from matchcast.sources.tables import TABLE_KEYS, Tables
from matchcast.workspace import work_path

_IDS = [("team_home", "team_home_id"), ("team_away", "team_away_id")]


# ---------------------------------------------------------------- schedule

def _labelled_schedule(t: Tables) -> DataFrame:
    s = t.schedule.filter(F.col("schedule_season") >= presets.FIRST_SEASON)
    return s.withColumn("week", fb.week_number("schedule_week", "schedule_season"))


@plan
def week_label_map(t: Tables) -> DataFrame:
    """Each distinct (raw week label, season) with its week number and
    whether the label could be read."""
    s = t.schedule.filter(F.col("schedule_season") >= presets.FIRST_SEASON)
    d = s.select("schedule_week", "schedule_season").distinct()
    return d.select("schedule_week", "schedule_season",
                    fb.week_number("schedule_week", "schedule_season").alias("week"),
                    fb.week_number("schedule_week", "schedule_season").isNotNull().alias("readable"))


@plan
def schedule_quarantine(t: Tables) -> DataFrame:
    """Schedule rows (season 2000 on) set aside because their week label
    cannot be read, with the reason."""
    s = drop_copies(_labelled_schedule(t), TABLE_KEYS["schedule"])
    return (s.filter(F.col("week").isNull()).drop("week")
            .withColumn("reason", F.lit("unreadable week label")))


@plan
def clean_schedule(t: Tables) -> DataFrame:
    """Games from 2000 on with team ids resolved and numeric weeks.

    Unknown names give NULL ids and the game stays; rows with unreadable week
    labels are left out (see `schedule_quarantine`)."""
    s = _labelled_schedule(t).filter(F.col("week").isNotNull())
    s = s.select("schedule_date", "schedule_season", F.col("week").alias("schedule_week"),
                 "team_home", "team_away")
    s = drop_copies(s, TABLE_KEYS["schedule"])
    s = resolve_ids(s, t.team_names, _IDS)
    return s.select("schedule_date", "schedule_season", "schedule_week",
                    "team_home_id", "team_away_id").distinct()


# ----------------------------------------------------------------- results

def _ratings(t: Tables) -> DataFrame:
    return drop_copies(t.ratings.select(
        "date", "team1", "team2", "score1", "score2", "neutral", "playoff",
        "elo1_pre", "elo2_pre", "qb1_value_pre", "qb2_value_pre", "qb1_adj", "qb2_adj"),
        TABLE_KEYS["ratings"])


@plan
def game_results(t: Tables) -> DataFrame:
    """Every clean game with its final score, outcome, winner, margin, Elo
    and quarterback ratings. A ratings row recorded with the sides swapped
    does not match."""
    g = clean_schedule(t)
    r = _ratings(t)
    j = g.join(r, (g.schedule_date == r.date) & (g.team_home_id == r.team1)
               & (g.team_away_id == r.team2), "left")
    return j.select(
        "schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
        F.col("score1").alias("score_home"), F.col("score2").alias("score_away"),
        (F.col("score1") + F.col("score2")).alias("total"),
        fb.home_win("score1", "score2").alias("home_team_win"),
        fb.winner("team_home_id", "team_away_id", "score1", "score2").alias("winning_team_id"),
        fb.margin("score1", "score2").alias("winning_team_margin"),
        "neutral", "playoff",
        F.col("elo1_pre").alias("elo_home_pre"), F.col("elo2_pre").alias("elo_away_pre"),
        F.col("qb1_value_pre").alias("home_qb_value_pre"),
        F.col("qb2_value_pre").alias("away_qb_value_pre"),
        F.col("qb1_adj").alias("home_qb_adj"), F.col("qb2_adj").alias("away_qb_adj"))


@plan
def unmatched_ratings(t: Tables) -> DataFrame:
    """Resolved games with no ratings row, flagging rows recorded swapped."""
    g = clean_schedule(t).filter(F.col("team_home_id").isNotNull()
                                 & F.col("team_away_id").isNotNull())
    r = t.ratings.select("date", "team1", "team2").distinct()
    missing = g.join(r, (g.schedule_date == r.date) & (g.team_home_id == r.team1)
                     & (g.team_away_id == r.team2), "left_anti")
    swapped = r.select(F.col("date").alias("_d"), F.col("team1").alias("_a"),
                       F.col("team2").alias("_h"), F.lit(True).alias("swapped"))
    out = missing.join(swapped, (missing.schedule_date == swapped._d)
                       & (missing.team_home_id == swapped._h)
                       & (missing.team_away_id == swapped._a), "left")
    return out.select("schedule_date", "schedule_season", "schedule_week", "team_home_id",
                      "team_away_id", F.coalesce("swapped", F.lit(False)).alias("swapped"))


# ------------------------------------------------------------------- lines

def _chosen_corrections(t: Tables) -> DataFrame:
    """The applicable correction per game: the latest, ties to the largest
    spread then the largest total (NULL lowest)."""
    u = drop_copies(t.odds_updates, TABLE_KEYS["odds_updates"])
    return latest_by(u.select("schedule_date", "team_home", "team_away", "home_team_spread",
                              "over_under_line", "updated_at"),
                     ["schedule_date", "team_home", "team_away"],
                     [F.col("updated_at"), F.col("home_team_spread"), F.col("over_under_line")])


def merge_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Fill missing totals from chosen corrections and record the corrected
    home spread; base values are never overridden and no game is added."""
    c = corrections.select("schedule_date", "team_home", "team_away",
                           F.col("home_team_spread").alias("_c_spread"),
                           F.col("over_under_line").alias("_c_total"))
    m = lines.join(c, ["schedule_date", "team_home", "team_away"], "left")
    return (m.withColumn("over_under_line", F.coalesce("over_under_line", "_c_total"))
             .withColumn("home_team_spread_update", F.col("_c_spread"))
             .drop("_c_spread", "_c_total"))


@plan
def odds_update_merge(t: Tables) -> DataFrame:
    """Base lines with late corrections merged in: corrections fill gaps only,
    one current row per game. Merging the same corrections again is a no-op."""
    base = drop_copies(t.odds.select(
        "schedule_date", "team_home", "team_away", "team_favorite_id",
        "spread_favorite", "over_under_line"), TABLE_KEYS["odds"])
    return merge_corrections(base, _chosen_corrections(t))


_ODDS_COLUMNS = ["schedule_date", "schedule_season", "schedule_week", "team_home", "team_away",
                 "team_favorite_id", "spread_favorite", "over_under_line"]


def _odds_with_ids(t: Tables) -> DataFrame:
    # project before dropping copies: a DISTINCT over every column would read them all
    o = drop_copies(t.odds.filter(F.col("schedule_season") >= presets.FIRST_SEASON)
                    .select(*_ODDS_COLUMNS), TABLE_KEYS["odds"])
    o = resolve_ids(o, t.team_names, _IDS)
    return o.withColumn("base_home_spread",
                        fb.home_signed_spread("team_favorite_id", "team_home_id",
                                              "team_away_id", "spread_favorite"))


@plan
def game_lines(t: Tables) -> DataFrame:
    """Clean lines per game: home-signed spread, over/under and period key,
    with corrections filling gaps. A game whose rows disagree is omitted."""
    o = _odds_with_ids(t)
    c = _chosen_corrections(t).withColumnsRenamed(
        {"home_team_spread": "_c_spread", "over_under_line": "_c_total"}).drop("updated_at")
    o = o.join(c, ["schedule_date", "team_home", "team_away"], "left")
    out = o.filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull()).select(
        "schedule_date", "schedule_season",
        fb.period_key("schedule_season", "schedule_week").alias("season_week"),
        "team_home_id", "team_away_id",
        F.coalesce("base_home_spread", "_c_spread").alias("home_team_spread"),
        F.coalesce("over_under_line", "_c_total").alias("over_under_line"))
    return one_per_key(out, ["schedule_date", "team_home_id", "team_away_id"])


@plan
def odds_conflicts(t: Tables) -> DataFrame:
    """Corrections that disagree with a base line already present (and are
    therefore ignored by the merge)."""
    o = _odds_with_ids(t)
    c = _chosen_corrections(t)
    j = o.join(c.withColumnsRenamed({"home_team_spread": "update_home_spread",
                                     "over_under_line": "update_over_under"}),
               ["schedule_date", "team_home", "team_away"])
    j = j.withColumn("base_over_under", F.col("over_under_line"))
    differs = ((F.col("update_home_spread") != F.col("base_home_spread"))
               | (F.col("update_over_under") != F.col("base_over_under")))
    return j.filter(F.coalesce(differs, F.lit(False))).select(
        "schedule_date", "team_home", "team_away", "base_home_spread", "update_home_spread",
        "base_over_under", "update_over_under")


@plan
def cover_outcomes(t: Tables) -> DataFrame:
    """Per game with both ids: whether the total went under the line and
    whether the home side covered the spread."""
    g = game_results(t).filter(F.col("team_home_id").isNotNull()
                               & F.col("team_away_id").isNotNull())
    lines = game_lines(t).select("schedule_date", "team_home_id", "team_away_id",
                                 "home_team_spread", "over_under_line")
    j = g.join(lines, ["schedule_date", "team_home_id", "team_away_id"], "left")
    return j.select("schedule_date", "team_home_id", "team_away_id", "total", "over_under_line",
                    fb.under_cover("total", "over_under_line").alias("under_cover"),
                    "home_team_spread",
                    fb.home_cover("home_team_spread", "score_home", "score_away").alias("home_cover"))


# ------------------------------------------------------ records and efficiency

_MEASURES = [  # (output stem, value column, rank column)
    ("total_dvoa", "total_dvoa", "total_dvoa_rank"),
    ("total_weighted_dvoa", "weighted_dvoa", "weighted_dvoa_rank"),
    ("off_dvoa", "off_dvoa", "off_dvoa_rank"),
    ("off_weighted_dvoa", "off_weighted_dvoa", "off_weighted_dvoa_rank"),
    ("def_dvoa", "def_dvoa", "def_dvoa_rank"),
    ("def_weighted_dvoa", "def_weighted_dvoa", "def_weighted_dvoa_rank"),
    ("st_dvoa", "st_dvoa", "st_dvoa_rank"),
    ("st_weighted_dvoa", "st_weighted_dvoa", "st_weighted_dvoa_rank"),
]


@plan
def team_records(t: Tables) -> DataFrame:
    """Each team-week's 'W-L[-T]' record text parsed into three integers;
    a missing or malformed part is NULL."""
    e = drop_copies(t.efficiency.select("season", "week", "team", "w_l"), TABLE_KEYS["efficiency"])
    return e.select("season", "week", "team", "w_l",
                    fb.record_part("w_l", 1).alias("wins"),
                    fb.record_part("w_l", 2).alias("losses"),
                    fb.record_part("w_l", 3).alias("ties"))


def _efficiency_rows(t: Tables, columns: list[str]) -> DataFrame:
    """Efficiency rows (copies dropped) cut to `columns`, with the parsed record."""
    keep = list(dict.fromkeys(["season", "week", "team", "w_l", *columns]))
    e = drop_copies(t.efficiency.select(*keep), TABLE_KEYS["efficiency"])
    return e.withColumns({"wins": fb.record_part("w_l", 1),
                          "losses": fb.record_part("w_l", 2),
                          "ties": fb.record_part("w_l", 3)})


def _rank_name(stem: str) -> str:
    # total_weighted_dvoa -> weighted_total_dvoa_rank; off_dvoa -> off_dvoa_rank
    if "_weighted_" in stem:
        unit = stem.split("_weighted_")[0]
        return f"weighted_{unit}_dvoa_rank"
    return f"{stem}_rank"


@plan
def game_efficiency_sides(t: Tables) -> DataFrame:
    """Both sides' same-week records, efficiency measures and ranks."""
    g = clean_schedule(t).filter(F.col("team_home_id").isNotNull()
                                 & F.col("team_away_id").isNotNull())
    cols = {"wins": "{side}_wins", "losses": "{side}_losses", "ties": "{side}_ties"}
    for stem, value, rank in _MEASURES:
        cols[value] = "{side}_" + stem
        cols[rank] = "{side}_" + _rank_name(stem)
    measures = [c for _, v, r in _MEASURES for c in (v, r)]
    j = attach_sides(g, _efficiency_rows(t, measures),
                     {"schedule_season": "season", "schedule_week": "week"},
                     "team", {"home": "team_home_id", "away": "team_away_id"}, cols)
    order = ["schedule_date", "team_home_id", "team_away_id"]
    for side in ("home", "away"):
        order += [f"{side}_wins", f"{side}_losses", f"{side}_ties"]
        for stem, _, _ in _MEASURES:
            order += [f"{side}_{stem}", f"{side}_{_rank_name(stem)}"]
    return j.select(*order)


# ----------------------------------------------------------- score forecast

@plan
def team_week_scores(t: Tables) -> DataFrame:
    """One points row per team and week from both sides of its games."""
    g = game_results(t)
    sides = F.explode(F.array(
        F.struct(F.col("team_home_id").alias("team_id"), F.col("score_home").alias("pts")),
        F.struct(F.col("team_away_id").alias("team_id"), F.col("score_away").alias("pts"))))
    s = g.select("schedule_season", "schedule_week", sides.alias("s")).select(
        "s.team_id", "schedule_season", "schedule_week", "s.pts")
    return (s.filter(F.col("team_id").isNotNull())
            .groupBy("team_id", "schedule_season", "schedule_week")
            .agg(F.sum("pts").alias("score")))


@plan
def score_moving_average(t: Tables) -> DataFrame:
    """Five-row within-season moving average of each team's points."""
    f = blended_score_forecast(team_week_scores(t), "team_id", "schedule_season",
                               "schedule_week", "score")
    return f.select("team_id", "schedule_season", "schedule_week", "score", "sma")


@plan
def team_score_forecast(t: Tables) -> DataFrame:
    """Two-stage smoothed points forecast per team and week, falling back to
    the current row's first stage (which contains its own score)."""
    f = blended_score_forecast(team_week_scores(t), "team_id", "schedule_season",
                               "schedule_week", "score")
    return f.select("team_id", "schedule_season", "schedule_week", "score", "sma",
                    "ewma_type1", "ewma_type2", "score_forecast")


@plan
def team_score_forecast_no_leak(t: Tables) -> DataFrame:
    """The points forecast without the fallback to the row's own score."""
    f = blended_score_forecast(team_week_scores(t), "team_id", "schedule_season",
                               "schedule_week", "score", leak=False)
    return f.select("team_id", "schedule_season", "schedule_week", "score", "score_forecast")


# -------------------------------------------------------------- game table

GAME_TABLE_COLUMNS = [
    "schedule_date", "schedule_season", "schedule_week", "season_week", "team_home_id",
    "team_away_id", "score_home", "score_away", "total", "home_team_win",
    "elo_home_pre", "elo_away_pre", "matchup_h_a_delta_elo_pre",
    "home_qb_value_pre", "away_qb_value_pre", "matchup_h_a_delta_qb_value_pre",
    "home_qb_adj", "away_qb_adj", "matchup_h_a_delta_qb_adj",
    "score_home_ewma", "score_away_ewma",
    "home_wins", "away_wins", "matchup_h_a_delta_wins",
    "home_losses", "away_losses", "matchup_h_a_delta_losses",
    "h_tot_wght_dvoa", "a_tot_wght_dvoa", "matchup_h_a_delta_tot_wght_dvoa",
    "h_off_wght_dvoa", "a_off_wght_dvoa", "matchup_h_a_delta_off_wght_dvoa",
    "h_def_wght_dvoa", "a_def_wght_dvoa", "matchup_h_a_delta_def_wght_dvoa",
    "h_st_wght_dvoa", "a_st_wght_dvoa", "matchup_h_a_delta_st_wght_dvoa",
    "over_under_line", "under_cover", "home_team_spread", "home_cover",
]
GAME_KEY = ["schedule_date", "team_home_id", "team_away_id"]


@plan
def game_feature_table(t: Tables) -> DataFrame:
    """The 43-column game table: one row per complete game with results,
    ratings, score forecasts, records, weighted efficiency, lines, cover
    flags and home-minus-away deltas.

    Incomplete games are dropped only at the end, after every series that
    they feed has been computed.
    """
    g = game_results(t)
    fc = team_score_forecast(t).select("team_id", "schedule_season", "schedule_week",
                                       "score_forecast")
    g = attach_sides(g, fc, {"schedule_season": "schedule_season", "schedule_week": "schedule_week"},
                     "team_id", {"home": "team_home_id", "away": "team_away_id"},
                     {"score_forecast": "score_{side}_ewma"})
    eff_cols = {"wins": "{side}_wins", "losses": "{side}_losses",
                "weighted_dvoa": "{side}_tot_wght_dvoa",
                "off_weighted_dvoa": "{side}_off_wght_dvoa",
                "def_weighted_dvoa": "{side}_def_wght_dvoa",
                "st_weighted_dvoa": "{side}_st_wght_dvoa"}
    measures = ["weighted_dvoa", "off_weighted_dvoa", "def_weighted_dvoa", "st_weighted_dvoa"]
    g = attach_sides(g, _efficiency_rows(t, measures),
                     {"schedule_season": "season", "schedule_week": "week"},
                     "team", {"home": "team_home_id", "away": "team_away_id"}, eff_cols)
    g = g.withColumnsRenamed({f"{s}_{m}_wght_dvoa": f"{s[0]}_{m}_wght_dvoa"
                              for s in ("home", "away") for m in ("tot", "off", "def", "st")})
    lines = game_lines(t).select(*GAME_KEY, "season_week", "home_team_spread", "over_under_line")
    g = g.join(lines, GAME_KEY, "left")
    g = g.filter(F.col("h_tot_wght_dvoa").isNotNull() & F.col("elo_home_pre").isNotNull()
                 & F.col("score_home_ewma").isNotNull() & F.col("score_away_ewma").isNotNull())
    g = pair_deltas(g, presets.GAME_PAIRS)
    g = g.withColumns({
        "under_cover": fb.under_cover("total", "over_under_line"),
        "home_cover": fb.home_cover("home_team_spread", "score_home", "score_away")})
    return g.select(*GAME_TABLE_COLUMNS)


def write_game_table(spark, folder: str, path: str | None = None) -> DataFrame:
    """The game-table job: check the inputs, write the schedule rows whose
    week label cannot be read to a quarantine table, and write the game
    table sorted by date, home id and away id (a rerun replaces both)."""
    t = Tables(spark, folder)
    base = path or work_path(spark, folder, "game_table")
    replace_table(schedule_quarantine(t), f"{base}/quarantine")
    return replace_table(game_feature_table(t), f"{base}/games", GAME_KEY)


def upsert_lines(spark, folder: str, path: str | None = None) -> DataFrame:
    """Upsert the corrected lines into the stored lines table: games present
    in the odds are replaced by their merged rows, other stored games stay.
    Rerunning with the same odds and corrections changes nothing, and a run
    that stops midway leaves the stored lines as they were."""
    t = Tables(spark, folder)
    path = path or work_path(spark, folder, "lines")
    incoming = odds_update_merge(t)
    stored = read_latest(spark, path)
    if stored is None:
        return write_next(incoming, path)
    key = ["schedule_date", "team_home", "team_away"]
    other = stored.select(*incoming.columns).join(incoming.select(*key), key, "left_anti")
    return write_next(other.unionByName(incoming), path)
