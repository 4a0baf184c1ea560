"""Season and team reports over the game and play tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.functions import football as fb
from matchcast.functions.columns import nan_to_null
from matchcast.operators.ranking import positions_within
from matchcast.plans.base import plan
from matchcast.plans.form import clean_plays
from matchcast.plans.games import GAME_KEY, clean_schedule, game_lines, game_results
from matchcast.sources.tables import Tables
from matchcast.workspace import checkpoint_root


def _both_sides(g: DataFrame, home: dict[str, str], away: dict[str, str]) -> DataFrame:
    """One row per game and side: `home`/`away` map output names to columns."""
    sides = F.explode(F.array(
        F.struct(*[F.col(c).alias(n) for n, c in home.items()]),
        F.struct(*[F.col(c).alias(n) for n, c in away.items()])))
    keep = [c for c in g.columns if c not in set(home.values()) | set(away.values())]
    return g.select(*keep, sides.alias("_s")).select(*keep, "_s.*")


@plan
def team_season_records(t: Tables) -> DataFrame:
    """Games, wins, losses, ties, points for and against per team and season."""
    g = game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull()
                               & F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    s = _both_sides(g.select("schedule_season", "team_home_id", "team_away_id", "score_home", "score_away"),
                    {"team_id": "team_home_id", "pf": "score_home", "pa": "score_away"},
                    {"team_id": "team_away_id", "pf": "score_away", "pa": "score_home"})
    return s.groupBy("team_id", "schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"))


def _covered_games(t: Tables) -> DataFrame:
    """Game results with both ids, their lines and cover flags."""
    g = game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    lines = game_lines(t).select(*GAME_KEY, "home_team_spread", "over_under_line")
    j = g.join(lines, GAME_KEY, "left")
    return j.withColumns({
        "under_cover": fb.under_cover("total", "over_under_line"),
        "home_cover": fb.home_cover("home_team_spread", "score_home", "score_away")})


@plan
def cover_rates_by_season(t: Tables) -> DataFrame:
    """Per season, how often totals went under and home sides covered."""
    c = _covered_games(t)
    return c.groupBy("schedule_season").agg(
        F.count("under_cover").alias("n_total_games"),
        F.avg("under_cover").alias("under_rate"),
        F.count("home_cover").alias("n_spread_games"),
        F.avg("home_cover").alias("home_cover_rate"))


@plan
def favorite_win_rate_by_spread(t: Tables, cap: int = 14) -> DataFrame:
    """How often the favourite wins outright, by whole points of spread
    (every spread of `cap` points or more in the last bucket)."""
    c = _covered_games(t).filter(
        F.col("home_team_spread").isNotNull() & (F.col("home_team_spread") != 0)
        & F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    fav_won = F.when(F.col("home_team_spread") < 0, F.col("score_home") > F.col("score_away")) \
               .otherwise(F.col("score_away") > F.col("score_home"))
    c = c.withColumn("bucket", F.least(F.floor(F.abs("home_team_spread")), F.lit(cap)).cast("int"))
    return c.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(fav_won).alias("n_favorite_wins")).withColumn(
        "favorite_win_rate", F.col("n_favorite_wins") / F.col("n_games"))


@plan
def line_error_by_season(t: Tables) -> DataFrame:
    """Per season, mean absolute miss of the over/under and of the spread."""
    c = _covered_games(t).withColumns({
        "total_error": F.abs(F.col("total") - F.col("over_under_line")),
        "spread_error": F.abs(F.col("score_home") - F.col("score_away") + F.col("home_team_spread"))})
    return c.groupBy("schedule_season").agg(
        F.count("total_error").alias("n_total"), F.avg("total_error").alias("mean_total_error"),
        F.count("spread_error").alias("n_spread"), F.avg("spread_error").alias("mean_spread_error"))


@plan
def home_advantage_by_season(t: Tables) -> DataFrame:
    """Per season at non-neutral sites: games, mean home margin, home win rate."""
    g = game_results(t).filter(F.col("score_home").isNotNull() & F.col("score_away").isNotNull()
                               & (F.col("neutral") == 0))
    return g.groupBy("schedule_season").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(F.col("score_home") - F.col("score_away")).alias("mean_home_margin"),
        F.avg("home_team_win").alias("home_win_rate"))


@plan
def strength_of_schedule(t: Tables) -> DataFrame:
    """Per team and season, the mean pre-game Elo of the opponents faced."""
    g = game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    s = _both_sides(g.select("schedule_season", "team_home_id", "team_away_id", "elo_home_pre", "elo_away_pre"),
                    {"team_id": "team_home_id", "opp_elo": "elo_away_pre"},
                    {"team_id": "team_away_id", "opp_elo": "elo_home_pre"})
    return s.groupBy("team_id", "schedule_season").agg(
        F.count("opp_elo").alias("n_games"), F.avg("opp_elo").alias("mean_opponent_elo"))


@plan
def play_mix_by_team_season(t: Tables) -> DataFrame:
    """Per offence and season: plays, rushing and passing shares and the mean
    efficiency of each kind."""
    p = clean_plays(t, ["posteam", "season", "rush_attempt", "pass_attempt", "epa"]) \
        .filter(F.col("posteam").isNotNull())
    epa = nan_to_null("epa")
    rush, pas = F.col("rush_attempt") == 1, F.col("pass_attempt") == 1
    return p.groupBy("posteam", "season").agg(
        F.count(F.lit(1)).alias("n_plays"),
        (F.count_if(rush) / F.count(F.lit(1))).alias("rush_share"),
        (F.count_if(pas) / F.count(F.lit(1))).alias("pass_share"),
        F.avg(F.when(rush, epa)).alias("rush_epa"),
        F.avg(F.when(pas, epa)).alias("pass_epa"))


def _scrimmage_plays(t: Tables) -> DataFrame:
    p = clean_plays(t, ["posteam", "season", "rush_attempt", "pass_attempt", "epa"])
    return p.filter(F.col("posteam").isNotNull()
                    & ((F.col("rush_attempt") == 1) | (F.col("pass_attempt") == 1))
                    & F.col("epa").isNotNull() & ~F.isnan("epa"))


@plan
def team_epa_season_ranking(t: Tables) -> DataFrame:
    """Offences ranked within each season by mean efficiency per rushing or
    passing play (ties share a rank)."""
    s = _scrimmage_plays(t).groupBy("season", "posteam").agg(
        F.count(F.lit(1)).alias("n_plays"), F.avg("epa").alias("mean_epa"))
    # ranks compare means exactly, so every branch must read the same ones
    checkpoint_root(t.spark)
    s = s.checkpoint()
    r = positions_within(s, ["season"], -F.col("mean_epa"), [F.col("mean_epa").desc()],
                         "rank", fn=F.rank)
    return r.select("season", "posteam", "n_plays", "mean_epa", "rank")


@plan
def approx_team_epa_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of per-play efficiency for
    every offence and season, from mergeable per-task summaries."""
    q = F.percentile_approx("epa", [0.1, 0.5, 0.9], accuracy)
    s = _scrimmage_plays(t).groupBy("posteam", "season").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return s.select("posteam", "season", "n", F.col("_q")[0].alias("q10"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


@plan
def approx_distinct_games_per_team(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct games per offence from fixed-size HLL sketches
    (exact while a team's count stays in the sketch's list and set modes)."""
    p = t.plays.select("posteam", "game_id").filter(F.col("posteam").isNotNull())
    return p.groupBy("posteam").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("game_id", lg_k)).alias("games_estimate"))


@plan
def late_play_audit(t: Tables, late_after: int = 1) -> DataFrame:
    """Per season and week: plays, plays loaded more than `late_after` days
    after the game, and the longest delay in days."""
    p = clean_plays(t, ["season", "week", "game_date", "loaded_at"])
    # calendar days from the game to the UTC date of arrival, whatever the
    # session time zone
    utc_day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000))
    delay = (utc_day - F.unix_date("game_date")).cast("int")
    p = p.withColumn("delay_days", delay)
    return p.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_if(F.col("delay_days") > late_after).alias("n_late"),
        F.max("delay_days").alias("max_delay_days"))


@plan
def team_bye_weeks(t: Tables) -> DataFrame:
    """Each team's regular-season weeks without a game, up to its last
    regular week of that season."""
    g = clean_schedule(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    s = _both_sides(g.select("schedule_season", "schedule_week", "team_home_id", "team_away_id"),
                    {"team_id": "team_home_id"}, {"team_id": "team_away_id"})
    last_regular = F.when(F.col("schedule_season") >= presets.LONG_SEASON_FROM,
                          F.lit(presets.REGULAR_WEEKS_LONG)).otherwise(F.lit(presets.REGULAR_WEEKS_SHORT))
    played = s.select("team_id", "schedule_season", F.col("schedule_week").alias("week")).distinct()
    span = (s.filter(F.col("schedule_week") <= last_regular)
            .groupBy("team_id", "schedule_season").agg(F.max("schedule_week").alias("_last")))
    weeks = span.filter("_last >= 1").select("team_id", "schedule_season",
                        F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("week"))
    return weeks.join(played, ["team_id", "schedule_season", "week"], "left_anti")


@plan
def team_rest_days(t: Tables) -> DataFrame:
    """Days of rest before each game for both sides (days since the team's
    previous game date, NULL for its first), and the home advantage in rest.

    The window runs over each team's distinct game dates, one row per date,
    so a team playing several games a week never makes a large window group;
    the result is joined back to the games.
    """
    g = clean_schedule(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    dates = _both_sides(g.select("schedule_date", "team_home_id", "team_away_id"),
                        {"team_id": "team_home_id"}, {"team_id": "team_away_id"}).distinct()
    w = Window.partitionBy("team_id").orderBy("schedule_date")
    rest = dates.withColumn("rest_days", F.datediff("schedule_date", F.lag("schedule_date").over(w)))
    h = rest.select(F.col("team_id").alias("team_home_id"), "schedule_date",
                    F.col("rest_days").alias("home_rest_days"))
    a = rest.select(F.col("team_id").alias("team_away_id"), "schedule_date",
                    F.col("rest_days").alias("away_rest_days"))
    games = g.select(*GAME_KEY).distinct()
    out = games.join(h, ["team_home_id", "schedule_date"], "left").join(a, ["team_away_id", "schedule_date"], "left")
    return out.select(*GAME_KEY, "home_rest_days", "away_rest_days",
                      (F.col("home_rest_days") - F.col("away_rest_days")).alias("rest_advantage"))


@plan
def spread_error_by_team(t: Tables) -> DataFrame:
    """Per team and season, how far the closing spread missed the actual
    margin in the team's games (home or away), to spot mispriced teams.

    For a game, the miss is score_home - score_away + home_team_spread (how
    much the home side beat the line by); a team's signed miss is that value
    from its own side."""
    c = _covered_games(t).filter(F.col("home_team_spread").isNotNull() & F.col("score_home").isNotNull()
                                 & F.col("score_away").isNotNull())
    c = c.withColumn("miss", F.col("score_home") - F.col("score_away") + F.col("home_team_spread"))
    s = _both_sides(c.select("schedule_season", "team_home_id", "team_away_id", "miss",
                             (-F.col("miss")).alias("neg_miss")),
                    {"team_id": "team_home_id", "signed_miss": "miss"},
                    {"team_id": "team_away_id", "signed_miss": "neg_miss"})
    return s.groupBy("team_id", "schedule_season").agg(
        F.count(F.lit(1)).alias("n_games"), F.avg("signed_miss").alias("mean_cover_margin"),
        F.avg(F.abs("signed_miss")).alias("mean_abs_miss"))
