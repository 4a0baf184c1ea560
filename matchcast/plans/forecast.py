"""The weekly forecast: three models over the matchup feature table.

A home-win logistic model, and least-squares models for the bookmaker's home
spread and over/under line. The feature table is written once and read back,
so every fit and every cross-validation pass starts from a materialised table
instead of re-running the play aggregation. All folds of a model share each
pass over the data (see `matchcast.operators.glm`).
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.operators import glm
from matchcast.operators.models import (ModelSpec, dense_features, fold_from_position, hashed_fold,
                                        stratified_fold_bounds, with_design)
from matchcast.operators.ranking import positions_within
from matchcast.plans.base import plan
from matchcast.plans.form import store_matchup_features
from matchcast.plans.games import GAME_KEY
from matchcast.sources.sinks import replace_table
from matchcast.sources.tables import Tables
from matchcast.workspace import work_path

MODEL_NAMES = list(presets.MODELS)
SHARED_NUMERIC = [c for trio in presets.GAME_PAIRS + presets.FORM_PAIRS for c in trio] + \
                 ["schedule_season", "schedule_week"]
FULL_MODEL = presets.N_FOLDS  # model id of the fit on all training rows


def feature_table(t: Tables) -> DataFrame:
    """The stored feature table, written once per catalogue.

    Every fit and pass reads the stored rows, so the plays are aggregated
    once. Each run writes to a folder of its own, and concurrent runs never
    share or overwrite each other's copy.
    """
    return t.memo("matchup_features", lambda: store_matchup_features(
        t, work_path(t.spark, t.folder, "model_features", uuid.uuid4().hex)))


# ------------------------------------------------------------------ levels

@plan
def team_indicator_levels(t: Tables) -> DataFrame:
    """One indicator column per home and away team id seen in the feature
    table; the smallest id of each side is the dropped reference level."""
    f = feature_table(t)
    sides = f.select(F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("team_home_id").alias("team_id")),
        F.struct(F.lit("away").alias("side"), F.col("team_away_id").alias("team_id")))).alias("s"))
    levels = sides.select("s.*").filter(F.col("team_id").isNotNull()).distinct()
    first = levels.groupBy("side").agg(F.min("team_id").alias("_first"))
    return levels.join(first, "side").select(
        "side", "team_id", F.concat_ws("_", "side", "team_id").alias("column_name"),
        (F.col("team_id") == F.col("_first")).alias("dropped"))


def kept_levels(t: Tables) -> dict[str, list[str]]:
    """Kept indicator levels per side, in code-point order (one per team)."""
    def build():
        rows = team_indicator_levels(t).filter(~F.col("dropped")).select("side", "team_id").collect()
        out = {"home": [], "away": []}
        for r in rows:
            out[r["side"]].append(r["team_id"])
        return {k: sorted(v) for k, v in out.items()}
    return t.memo("kept_levels", build)


def model_spec(t: Tables, name: str) -> ModelSpec:
    cfg = presets.MODELS[name]
    lv = kept_levels(t)
    return ModelSpec(name, cfg["label"], tuple(SHARED_NUMERIC + cfg["extra"]),
                     (("team_home_id", "home", tuple(lv["home"])),
                      ("team_away_id", "away", tuple(lv["away"]))),
                     "logistic" if name == "win" else "linear")


# ----------------------------------------------------------------- periods

@plan
def open_periods(t: Tables) -> DataFrame:
    """Periods that still have unplayed games."""
    f = feature_table(t).filter(F.col("season_week").isNotNull())
    unplayed = F.col("score_home").isNull() | F.col("score_away").isNull()
    g = f.groupBy("season_week").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(unplayed).alias("n_unplayed"),
        F.min("schedule_date").alias("first_date"), F.max("schedule_date").alias("last_date"))
    return g.filter(F.col("n_unplayed") > 0)


def default_holdout(t: Tables) -> str | None:
    """The open period with the latest game (ties: largest period key)."""
    row = open_periods(t).orderBy(F.col("last_date").desc(), F.col("season_week").desc()).first()
    return None if row is None else row["season_week"]


def _holdout(t: Tables, holdout: str | None) -> str | None:
    return holdout if holdout is not None else t.memo("holdout", lambda: default_holdout(t))


def training_rows(t: Tables, name: str, holdout: str | None) -> DataFrame:
    spec = model_spec(t, name)
    d = with_design(feature_table(t), spec)
    return d.filter(~F.col("season_week").eqNullSafe(F.lit(holdout))
                    & F.col("features").isNotNull() & F.col("label").isNotNull())


def scoring_rows(t: Tables, name: str, holdout: str | None) -> DataFrame:
    d = with_design(feature_table(t), model_spec(t, name))
    return d.filter(F.col("season_week") == F.lit(holdout))


@plan
def period_holdout_split(t: Tables, holdout: str | None = None) -> DataFrame:
    """Per model, training and scoring game counts for one held-out period."""
    key = _holdout(t, holdout)
    parts = []
    for name in MODEL_NAMES:
        tr = training_rows(t, name, key).agg(F.count(F.lit(1)).alias("n_train"))
        sc = scoring_rows(t, name, key).agg(
            F.count(F.lit(1)).alias("n_score"),
            F.count_if(F.col("features").isNotNull()).alias("n_score_complete"))
        parts.append(tr.crossJoin(sc).select(F.lit(name).alias("model"), "n_train", "n_score",
                                             "n_score_complete"))
    return reduce(DataFrame.unionByName, parts)


@plan
def model_design_matrix(t: Tables, holdout: str | None = None) -> DataFrame:
    """Every training and scoring game's feature vector and label per model."""
    key = _holdout(t, holdout)
    parts = []
    for name in MODEL_NAMES:
        for role, rows in (("train", training_rows(t, name, key)), ("score", scoring_rows(t, name, key))):
            label = F.col("label") if role == "train" else F.lit(None).cast("double")
            parts.append(rows.select(F.lit(name).alias("model"), *GAME_KEY, F.lit(role).alias("role"),
                                     label.alias("label"),
                                     dense_features(model_spec(t, name)).alias("features")))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------- folds

def _with_stratified_folds(rows: DataFrame, k: int = presets.N_FOLDS) -> DataFrame:
    counts = {r["label"]: r["n"] for r in
              rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = stratified_fold_bounds(counts, k)
    order = [F.col(c).asc() for c in GAME_KEY]
    ranked = positions_within(rows, ["label"], F.unix_date("schedule_date"), order, "_pos")
    return ranked.withColumn("fold", fold_from_position(F.col("label"), F.col("_pos") - 1, bounds)) \
                 .drop("_pos")


def _with_hashed_folds(rows: DataFrame, k: int = presets.N_FOLDS) -> DataFrame:
    parts = [F.date_format("schedule_date", "yyyy-MM-dd"), F.col("team_home_id"), F.col("team_away_id")]
    return rows.withColumn("fold", hashed_fold(parts, presets.FOLD_SEED, k))


def rows_with_folds(t: Tables, name: str, holdout: str | None) -> DataFrame:
    rows = training_rows(t, name, holdout)
    return _with_stratified_folds(rows) if name == "win" else _with_hashed_folds(rows)


@plan
def stratified_folds(t: Tables, holdout: str | None = None) -> DataFrame:
    """Win-model training games in ten unshuffled folds stratified by outcome."""
    r = rows_with_folds(t, "win", _holdout(t, holdout))
    return r.select(*GAME_KEY, F.col("home_team_win").cast("int"), "fold")


@plan
def shuffled_folds(t: Tables, model: str = "spread", holdout: str | None = None) -> DataFrame:
    """Regression training games in ten seeded folds hashed from the game key."""
    return rows_with_folds(t, model, _holdout(t, holdout)).select(*GAME_KEY, "fold")


# ------------------------------------------------------------------ fitting

def _fit(spec: ModelSpec, rows: DataFrame, membership, reduced: glm.Reduced | None = None) -> dict[int, glm.Fit]:
    p = len(spec.feature_names)
    fitter = glm.fit_logistic if spec.kind == "logistic" else glm.fit_least_squares
    return fitter(rows, p, membership, reduced)


def _other_folds() -> Column:
    """The models of all folds that a row is not held out from."""
    return F.filter(F.array(*[F.lit(f) for f in range(presets.N_FOLDS)]), lambda f: f != F.col("fold"))


def fitted_models(t: Tables, name: str, holdout: str | None) -> tuple[DataFrame, dict[int, glm.Fit]]:
    """Training rows with folds, and the fits of every fold and of all rows
    (id FULL_MODEL), computed together."""
    key = _holdout(t, holdout)

    def build():
        # fold membership is a pure function of each row (the stratified
        # bounds are fixed when the plan is built), so the rows need no cache
        rows = rows_with_folds(t, name, key)
        membership = F.concat(_other_folds(), F.array(F.lit(FULL_MODEL)))
        return rows, _fit(model_spec(t, name), rows, membership)
    return t.memo(f"fits:{name}:{key}", build)


def _holdout_scores(t: Tables, name: str, holdout: str | None, out: str) -> DataFrame:
    key = _holdout(t, holdout)
    spec = model_spec(t, name)
    _, fits = fitted_models(t, name, key)
    rows = scoring_rows(t, name, key)
    if FULL_MODEL not in fits:  # no training rows: nothing can be predicted
        return rows.withColumn(out, F.lit(None).cast("double"))
    return glm.score(rows, fits[FULL_MODEL], spec.kind == "logistic", out)


def _win_outputs(df: DataFrame) -> DataFrame:
    p = F.col("home_team_win_probability")
    return df.withColumns({
        "predicted_winner": F.when(p > 0.5, F.col("team_home_id"))
                             .when(p.isNotNull(), F.col("team_away_id")),
        "win_probability": F.when(p > 0.5, p).when(p.isNotNull(), 1 - p)})


@plan
def win_probabilities(t: Tables, holdout: str | None = None) -> DataFrame:
    """Home-win probability, predicted winner and its probability per holdout game."""
    s = _win_outputs(_holdout_scores(t, "win", holdout, "home_team_win_probability"))
    return s.select(*GAME_KEY, "home_team_win_probability", "predicted_winner", "win_probability")


@plan
def spread_predictions(t: Tables, holdout: str | None = None) -> DataFrame:
    """Predicted bookmaker home spread per holdout game."""
    return _holdout_scores(t, "spread", holdout, "predicted_home_spread") \
        .select(*GAME_KEY, "predicted_home_spread")


@plan
def total_predictions(t: Tables, holdout: str | None = None) -> DataFrame:
    """Predicted bookmaker over/under line per holdout game."""
    return _holdout_scores(t, "total", holdout, "predicted_over_under_line") \
        .select(*GAME_KEY, "predicted_over_under_line")


def _coefficient_rows(t: Tables, name: str, holdout: str | None) -> list[tuple[str, float]]:
    spec = model_spec(t, name)
    fit = fitted_models(t, name, holdout)[1].get(FULL_MODEL)
    if fit is None:
        return []
    return list(zip(spec.feature_names, map(float, fit.coef))) + [("intercept", fit.intercept)]


@plan
def win_model_coefficients(t: Tables, holdout: str | None = None) -> DataFrame:
    """Coefficients and intercept of the home-win model by feature name."""
    rows = _coefficient_rows(t, "win", _holdout(t, holdout))
    return t.spark.createDataFrame(rows, "feature string, coefficient double")


@plan
def regression_coefficients(t: Tables, holdout: str | None = None) -> DataFrame:
    """Coefficients and intercepts of the spread and over/under models."""
    key = _holdout(t, holdout)
    rows = [(m, f, c) for m in ("spread", "total") for f, c in _coefficient_rows(t, m, key)]
    return t.spark.createDataFrame(rows, "model string, feature string, coefficient double")


# --------------------------------------------------------- cross-validation

def _oof(t: Tables, name: str, holdout: str | None) -> DataFrame:
    spec = model_spec(t, name)
    rows, fits = fitted_models(t, name, _holdout(t, holdout))
    cv = {m: f for m, f in fits.items() if m != FULL_MODEL}
    return glm.score_by_model(rows, cv, "fold", spec.kind == "logistic", "prediction")


@plan
def out_of_fold_predictions(t: Tables, holdout: str | None = None) -> DataFrame:
    """Out-of-fold predictions of all three models for every training game."""
    parts = [_oof(t, name, holdout).select(F.lit(name).alias("model"), *GAME_KEY, "fold", "label",
                                           "prediction")
             for name in MODEL_NAMES]
    return reduce(DataFrame.unionByName, parts)


def _accuracy(o: DataFrame, *by: str) -> DataFrame:
    hit = ((F.col("prediction") > 0.5).cast("double") == F.col("label")).cast("double")
    return o.groupBy(*by, "fold").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"))


@plan
def win_cv_accuracy(t: Tables, holdout: str | None = None) -> DataFrame:
    """Per fold: rows and accuracy of the home-win model fitted on the rest."""
    return _accuracy(_oof(t, "win", holdout))


def _regression_scores(o: DataFrame, *by: str) -> DataFrame:
    err = F.col("label") - F.col("prediction")
    g = o.groupBy(*by, "fold").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(err)).alias("mae"),
                                   F.sum(err * err).alias("_sse"),
                                   (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"))
    return g.select(*by, "fold", "n_rows", "mae",
                    F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


@plan
def spread_cv_scores(t: Tables, holdout: str | None = None) -> DataFrame:
    """Per fold: rows, mean absolute error and R-squared of the spread model."""
    return _regression_scores(_oof(t, "spread", holdout))


@plan
def total_cv_scores(t: Tables, holdout: str | None = None) -> DataFrame:
    """Per fold: rows, mean absolute error and R-squared of the total model."""
    return _regression_scores(_oof(t, "total", holdout))


@plan
def forecast_cv_metrics(t: Tables, holdout: str | None = None) -> DataFrame:
    """Unweighted means over the ten folds of accuracy, MAE and R-squared."""
    w = win_cv_accuracy(t, holdout=holdout).agg(F.avg("accuracy").alias("v"))
    parts = [w.select(F.lit("win").alias("model"), F.lit("accuracy").alias("metric"), F.col("v").alias("value"))]
    for name, fn in (("spread", spread_cv_scores), ("total", total_cv_scores)):
        s = fn(t, holdout=holdout).agg(F.avg("mae").alias("mae"), F.avg("r2").alias("r2"))
        parts += [s.select(F.lit(name).alias("model"), F.lit(m).alias("metric"), F.col(m).alias("value"))
                  for m in ("mae", "r2")]
    return reduce(DataFrame.unionByName, parts)


def feature_groups(spec: ModelSpec) -> dict[str, np.ndarray]:
    """The places of each group's features in a model: those of `presets.FEATURE_GROUPS`,
    all team indicators, the bookmaker line, and the score forecasts if it has them."""
    names = {g: [c for trio in pairs for c in trio] for g, pairs in presets.FEATURE_GROUPS.items()}
    extra = presets.MODELS[spec.name]["extra"]
    names |= {"team": spec.feature_names[len(spec.numeric):], "line": extra[:1]}
    if extra[1:]:
        names["score"] = extra[1:]
    place = {name: k for k, name in enumerate(spec.feature_names)}
    return {g: np.array([place[c] for c in own], int) for g, own in names.items()}


@plan
def feature_group_value(t: Tables, holdout: str | None = None) -> DataFrame:
    """What each group of features adds to the three models: their
    cross-validated quality with all features and without that group.

    Rows and folds stay the same. The models without a group are fitted
    together, in the passes that the models with all features take."""
    key = _holdout(t, holdout)
    full = forecast_cv_metrics(t, holdout=key).withColumnRenamed("value", "value_full")
    parts = []
    for name in MODEL_NAMES:
        spec = model_spec(t, name)
        groups = feature_groups(spec)
        ids = {g: (k + 1) * (FULL_MODEL + 1) for k, g in enumerate(groups)}  # and the fold
        reduced = {ids[g] + fold: (fold, out) for g, out in groups.items() for fold in range(presets.N_FOLDS)}
        rows = rows_with_folds(t, name, key)
        fits = {m: fit for m, fit in _fit(spec, rows, _other_folds(), reduced).items() if m in reduced}
        each = F.explode(F.array(*[F.struct(F.lit(g).alias("feature_group"), F.lit(k).alias("id")) for g, k in ids.items()]))
        apart = rows.withColumn("_group", each).select("*", "_group.feature_group", (F.col("_group.id") + F.col("fold")).alias("_model"))
        scored = glm.score_by_model(apart, fits, "_model", spec.kind == "logistic", "prediction")
        metrics = ["accuracy"] if name == "win" else ["mae", "r2"]
        scores = (_accuracy if name == "win" else _regression_scores)(scored, "feature_group")
        means = scores.groupBy("feature_group").agg(*[F.avg(m).alias(m) for m in metrics])
        values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value_without")) for m in metrics]))
        parts.append(means.select(F.lit(name).alias("model"), "feature_group", values))
    return (reduce(DataFrame.unionByName, parts).join(full, ["model", "metric"])
            .select("model", "feature_group", "metric", "value_full", "value_without"))


# ----------------------------------------------------------------- reports

@plan
def weekly_forecast_report(t: Tables, holdout: str | None = None) -> DataFrame:
    """Every holdout game with predicted winner and probability, predicted
    spread and over/under, beside the bookmaker lines."""
    key = _holdout(t, holdout)
    games = feature_table(t).filter(F.col("season_week") == F.lit(key)).select(
        "schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
        "home_team_spread", "over_under_line")
    r = (games.join(win_probabilities(t, holdout=key), GAME_KEY, "left")
         .join(spread_predictions(t, holdout=key), GAME_KEY, "left")
         .join(total_predictions(t, holdout=key), GAME_KEY, "left"))
    return r.select("schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
                    "predicted_winner", "win_probability", "home_team_spread", "predicted_home_spread",
                    "over_under_line", "predicted_over_under_line")


def run_weekly_forecast(spark, folder: str, holdout: str | None = None,
                        out: str | None = None, features: str | None = None) -> DataFrame:
    """The weekly job: write the cross-validated metrics and the period's
    report (partitioned by period, so a rerun replaces only that period).
    Without an open period the report is empty and not written. `features`
    is the path of a feature table written before; by default it is built."""
    t = Tables(spark, folder)
    if features:
        t.memo("matchup_features", lambda: spark.read.parquet(features))
    key = _holdout(t, holdout)
    base = out or work_path(spark, folder, "forecast")
    metrics = forecast_cv_metrics(t, holdout=key).withColumn("season_week", F.lit(key or "no open period"))
    replace_table(metrics, f"{base}/cv_metrics", partition_by=["season_week"])
    report = weekly_forecast_report(t, holdout=key)
    if key is None:
        return report
    report = report.withColumn("season_week", F.lit(key))
    written = replace_table(report, f"{base}/report", partition_by=["season_week"])
    return written.filter(F.col("season_week") == F.lit(key)).select(*report.columns[:-1])


@plan
def win_forecast_report(t: Tables, holdout: str | None = None) -> DataFrame:
    """Holdout games with predicted winner, its probability and the home-win
    probability."""
    key = _holdout(t, holdout)
    games = feature_table(t).filter(F.col("season_week") == F.lit(key)).select(
        "schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id")
    r = games.join(win_probabilities(t, holdout=key), GAME_KEY, "left")
    return r.select("schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
                    "predicted_winner", "win_probability", "home_team_win_probability")


@plan
def spread_forecast_report(t: Tables, holdout: str | None = None) -> DataFrame:
    """Holdout games with the winner forecast, bookmaker and predicted spread."""
    key = _holdout(t, holdout)
    games = feature_table(t).filter(F.col("season_week") == F.lit(key)).select(
        "schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
        "home_team_spread")
    r = games.join(win_probabilities(t, holdout=key), GAME_KEY, "left") \
             .join(spread_predictions(t, holdout=key), GAME_KEY, "left")
    return r.select("schedule_date", "schedule_season", "schedule_week", "team_home_id", "team_away_id",
                    "predicted_winner", "win_probability", "home_team_spread", "predicted_home_spread")


@plan
def line_value_edges(t: Tables, holdout: str | None = None) -> DataFrame:
    """Holdout games ranked by how far the predicted spread is from the
    bookmaker's, with the same difference for the over/under."""
    r = weekly_forecast_report(t, holdout=holdout).filter(
        F.col("predicted_home_spread").isNotNull() & F.col("home_team_spread").isNotNull())
    r = r.withColumns({
        "spread_edge": F.col("predicted_home_spread") - F.col("home_team_spread"),
        "total_edge": F.col("predicted_over_under_line") - F.col("over_under_line")})
    order = [F.abs("spread_edge").desc(), *[F.col(c).asc() for c in GAME_KEY]]
    ranked = positions_within(r, [], -F.abs("spread_edge"), order, "rank")
    return ranked.select(*GAME_KEY, "spread_edge", "total_edge", "rank")


# ----------------------------------------------------------------- backtest

def _backtest_season(f: DataFrame) -> int | None:
    unplayed = F.col("score_home").isNull() | F.col("score_away").isNull()
    row = (f.groupBy("schedule_season").agg(F.count_if(unplayed).alias("u"))
           .filter(F.col("u") == 0).agg(F.max("schedule_season").alias("s")).first())
    return None if row is None else row["s"]


@plan
def weekly_backtest(t: Tables, season: int | None = None) -> DataFrame:
    """Replay the weekly forecast over a past season: each period's games are
    predicted by models fitted on all games before the period began.

    All periods of a model are fitted together: a game trains every period
    that starts after it, so the periods share each pass over the data and
    their results do not depend on any order of execution."""
    f = feature_table(t)
    s = season if season is not None else _backtest_season(f)
    target = f.filter(F.col("schedule_season") == F.lit(s))
    periods = (target.filter(F.col("season_week").isNotNull()).groupBy("season_week")
               .agg(F.min("schedule_date").alias("_start")))
    w = Window.orderBy("season_week")
    periods = periods.withColumn("_pid", (F.row_number().over(w) - 1).cast("int"))
    plist = [(r["_pid"], r["_start"]) for r in periods.collect()]
    out = target.select(*GAME_KEY, "season_week").join(periods.select("season_week", "_pid"),
                                                       "season_week", "left")
    outputs = {"win": "home_team_win_probability", "spread": "predicted_home_spread",
               "total": "predicted_over_under_line"}
    for name, col in outputs.items():
        spec = model_spec(t, name)
        d = with_design(f, spec)
        train = d.filter(F.col("features").isNotNull() & F.col("label").isNotNull())
        starts = F.array(*[F.struct(F.lit(pid).alias("id"), F.lit(start).alias("start"))
                           for pid, start in plist])
        membership = F.transform(F.filter(starts, lambda e: e["start"] > F.col("schedule_date")),
                                 lambda e: e["id"])
        fits = _fit(spec, train, membership) if plist else {}
        scored = d.filter(F.col("schedule_season") == F.lit(s)).join(
            periods.select("season_week", "_pid"), "season_week")
        scored = glm.score_by_model(scored, fits, "_pid", spec.kind == "logistic", col) if fits else \
            scored.withColumn(col, F.lit(None).cast("double"))
        out = out.join(scored.select(*GAME_KEY, col), GAME_KEY, "left")
    return out.select(*GAME_KEY, "season_week", *outputs.values())


@plan
def forecast_calibration(t: Tables, season: int | None = None) -> DataFrame:
    """Backtested home-win probabilities against observed home-win rates,
    in tenths of probability."""
    b = weekly_backtest(t, season=season).filter(F.col("home_team_win_probability").isNotNull())
    games = feature_table(t).select(*GAME_KEY, "home_team_win").filter(F.col("home_team_win").isNotNull())
    j = b.join(games, GAME_KEY)
    p = F.col("home_team_win_probability")
    j = j.withColumn("bucket", F.least(F.floor(p * 10), F.lit(9)).cast("int"))
    return j.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_games"), F.avg(p).alias("mean_probability"),
                                   F.avg("home_team_win").alias("home_win_rate"))


# ---------------------------------------------------------------- summaries

TARGETS = ["home_team_win", "home_team_spread", "over_under_line"]


@plan
def target_summary(t: Tables) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and
    maximum of the three model targets."""
    f = feature_table(t)
    parts = []
    for c in TARGETS:
        v = F.col(c).cast("double")
        q = F.percentile(v, [0.25, 0.5, 0.75])
        parts.append(f.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                           F.stddev_samp(v).alias("std"), F.min(v).alias("min"), q.alias("_q"),
                           F.max(v).alias("max"))
                     .select(F.lit(c).alias("column"), "count", "mean", "std", "min",
                             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                             F.col("_q")[2].alias("q75"), "max"))
    return reduce(DataFrame.unionByName, parts)


@plan
def approx_target_quartiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the three targets from mergeable summaries."""
    f = feature_table(t)
    parts = []
    for c in TARGETS:
        v = F.col(c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        parts.append(f.agg(F.count(v).alias("count"), q.alias("_q")).select(
            F.lit(c).alias("column"), "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75")))
    return reduce(DataFrame.unionByName, parts)
