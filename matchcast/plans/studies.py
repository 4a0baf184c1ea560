"""Studies of the game data: lost games, divisions, the coming season, and bets on the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.functions import football as fb
from matchcast.operators import glm
from matchcast.operators.relational import attach_sides, drop_copies, resolve_ids
from matchcast.plans.base import plan
from matchcast.plans.forecast import feature_table, weekly_backtest
from matchcast.plans.games import GAME_KEY, game_results, team_score_forecast
from matchcast.plans.reports import team_season_records
from matchcast.sources.tables import TABLE_KEYS, Tables
from matchcast.workspace import checkpoint_root


@plan
def dropped_games(t: Tables) -> DataFrame:
    """Scheduled games that the game table leaves out, with the first reason
    that applies, so that they can be repaired at the source.

    The reasons: `week` (unreadable label), `name` (unknown team), `ratings`
    (no Elo of the home side), `efficiency` (none of the home side that week)
    and `score` (a side without a score forecast).
    """
    s = t.schedule.filter(F.col("schedule_season") >= presets.FIRST_SEASON).select(
        "schedule_date", "team_home", "team_away", "schedule_season", "schedule_week")
    s = drop_copies(s, TABLE_KEYS["schedule"])
    s = resolve_ids(s, t.team_names, [("team_home", "team_home_id"), ("team_away", "team_away_id")])
    s = s.withColumn("number", fb.week_number("schedule_week", "schedule_season"))

    rated = (game_results(t).filter(F.col("elo_home_pre").isNotNull())
             .select(*GAME_KEY, "schedule_season", F.col("schedule_week").alias("number"), F.lit(True).alias("rated")).distinct())
    measured = (t.efficiency.filter(F.col("weighted_dvoa").isNotNull())
                .select(F.col("season").alias("schedule_season"), F.col("week").alias("number"),
                        F.col("team").alias("team_home_id"), F.lit(True).alias("measured")).distinct())
    forecast = team_score_forecast(t).select("team_id", "schedule_season", "schedule_week", "score_forecast")
    s = s.join(rated, [*GAME_KEY, "schedule_season", "number"], "left")
    s = s.join(measured, ["schedule_season", "number", "team_home_id"], "left")
    s = attach_sides(s, forecast, {"schedule_season": "schedule_season", "number": "schedule_week"}, "team_id",
                     {"home": "team_home_id", "away": "team_away_id"}, {"score_forecast": "{side}_forecast"})
    reason = (F.when(F.col("number").isNull(), "week")
              .when(F.col("team_home_id").isNull() | F.col("team_away_id").isNull(), "name")
              .when(F.col("rated").isNull(), "ratings")
              .when(F.col("measured").isNull(), "efficiency")
              .when(F.col("home_forecast").isNull() | F.col("away_forecast").isNull(), "score"))
    return (s.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("schedule_date", "team_home", "team_away", "schedule_season", "schedule_week", "reason"))


@plan
def division_strength(t: Tables) -> DataFrame:
    """Per season and division, the mean Elo of its teams and their record
    against teams of other divisions."""
    d = (t.read("divisions").select("season", "team_id", "division").distinct()
         .filter((F.col("season") >= presets.FIRST_SEASON) & F.col("division").isNotNull()))
    g = game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    sides = F.array(*[
        F.struct(F.col(f"team_{own}_id").alias("team_id"), F.col(f"team_{other}_id").alias("opponent"),
                 F.col(f"elo_{own}_pre").alias("elo"), (F.col(f"score_{own}") - F.col(f"score_{other}")).alias("margin"))
        for own, other in (("home", "away"), ("away", "home"))])
    games = g.select(F.col("schedule_season").alias("season"), F.inline(sides))
    rivals = d.select("season", F.col("team_id").alias("opponent"), F.col("division").alias("rival"))
    games = d.join(games, ["season", "team_id"], "left").join(rivals, ["season", "opponent"], "left")
    outside = F.col("rival") != F.col("division")
    teams = games.groupBy("season", "division", "team_id").agg(
        F.avg("elo").alias("elo"), F.count_if(outside & (F.col("margin") > 0)).alias("wins"),
        F.count_if(outside & (F.col("margin") < 0)).alias("losses"),
        F.count_if(outside & (F.col("margin") == 0)).alias("ties"))
    return teams.groupBy("season", "division").agg(
        F.count(F.lit(1)).alias("n_teams"), F.avg("elo").alias("mean_elo"),
        *[F.sum(c).alias(c) for c in ("wins", "losses", "ties")])


@plan
def spread_edge_backtest(t: Tables, season: int | None = None) -> DataFrame:
    """How bets on the predicted spread against the bookmaker's would have
    ended, by whole points of disagreement, over the backtested games."""
    games = feature_table(t).select(*GAME_KEY, "home_team_spread", "score_home", "score_away")
    b = weekly_backtest(t, season=season).select(*GAME_KEY, "predicted_home_spread").join(games, GAME_KEY)
    b = b.withColumns({"edge": F.col("predicted_home_spread") - F.col("home_team_spread"),
                       "beat": F.col("score_home") + F.col("home_team_spread") - F.col("score_away")})
    # a negative edge backs the home side, so a bet wins where the signs differ
    b = b.filter((F.col("edge") != 0) & F.col("beat").isNotNull())
    won = -F.signum("edge") * F.signum("beat")
    return (b.groupBy(F.floor(F.abs("edge")).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(won > 0).alias("n_won"),
                 F.count_if(won < 0).alias("n_lost"), F.count_if(won == 0).alias("n_push"))
            .withColumn("win_share", F.try_divide(F.col("n_won"), F.col("n_won") + F.col("n_lost"))))


@plan
def forecast_vs_baselines(t: Tables, season: int | None = None) -> DataFrame:
    """Accuracy and Brier score of the win model, the Elo probability and the
    bookmaker's favourite over the same backtested games."""
    games = feature_table(t).select(*GAME_KEY, "home_team_spread", "home_team_win")
    elo = t.ratings.select(F.col("date").alias("schedule_date"), F.col("team1").alias("team_home_id"),
                           F.col("team2").alias("team_away_id"), F.col("elo_prob1").alias("elo")).distinct()
    b = (weekly_backtest(t, season=season).select(*GAME_KEY, F.col("home_team_win_probability").alias("model"))
         .join(games, GAME_KEY).join(elo, GAME_KEY)
         .filter(F.col("model").isNotNull() & F.col("elo").isNotNull() & F.col("home_team_win").isNotNull()
                 & (F.col("home_team_spread") != 0)))
    won = F.col("home_team_win")

    def judged(name: str, home: F.Column, brier: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("forecaster"), F.count(F.lit(1)).alias("n_games"),
                        F.avg((home.cast("int") == won).cast("double")).alias("accuracy"), brier.alias("brier_score"))

    return b.agg(F.array(
        *[judged(c, F.col(c) > 0.5, F.avg((F.col(c) - won) ** 2)) for c in ("model", "elo")],
        judged("line", F.col("home_team_spread") < 0, F.lit(None).cast("double"))).alias("all")).select(F.inline("all"))


@plan
def season_strength(t: Tables) -> DataFrame:
    """Per team and season: games, share won, points scored and allowed a
    game, the mean pre-game Elo, and the share won in the season after."""
    g = game_results(t).filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())
    sides = F.array(*[F.struct(F.col(f"team_{s}_id").alias("team_id"), F.col(f"elo_{s}_pre").alias("elo"))
                      for s in ("home", "away")])
    elo = (g.select(F.col("schedule_season").alias("season"), F.inline(sides))
           .groupBy("team_id", "season").agg(F.avg("elo").alias("elo")))
    s = team_season_records(t).select(
        "team_id", F.col("schedule_season").alias("season"), "games", (F.col("wins") / F.col("games")).alias("win_share"),
        (F.col("points_for") / F.col("games")).alias("scored"), (F.col("points_against") / F.col("games")).alias("allowed"))
    after = s.select("team_id", (F.col("season") - 1).alias("season"), F.col("win_share").alias("next_win_share"))
    return s.join(elo, ["team_id", "season"], "left").join(after, ["team_id", "season"], "left")


@plan
def next_season_wins(t: Tables) -> DataFrame:
    """Every team's wins in the coming season, predicted from its latest one.

    Least squares over all past team seasons. Without any of them, or for a
    team without an Elo, the prediction is NULL.
    """
    measures = ["win_share", "scored", "allowed", "elo"]
    checkpoint_root(t.spark)
    s = season_strength(t).checkpoint()
    complete = F.forall(F.array(*measures), lambda x: x.isNotNull())
    s = s.withColumn("features", F.when(complete, F.array(*measures)))
    past = s.filter(F.col("features").isNotNull() & F.col("next_win_share").isNotNull())
    fits = glm.fit_least_squares(past.select("features", F.col("next_win_share").alias("label")), len(measures),
                                 F.array(F.lit(0)))
    latest = s.join(s.agg(F.max("season").alias("season")), "season", "left_semi")
    latest = (glm.score(latest, fits[0], False, "share") if fits
              else latest.withColumn("share", F.lit(None).cast("double")))
    share = F.when(F.col("share").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "share")))
    return latest.select("team_id", (F.col("season") + 1).alias("season"), share.alias("predicted_win_share"),
                         (share * F.col("games")).alias("predicted_wins"))
