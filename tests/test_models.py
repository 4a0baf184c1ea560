"""Regression fits, fold schemes and ranking against direct computations."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchcast.operators import glm, sparse_fits
from matchcast.operators.models import (ModelSpec, dense_features, fold_from_position, hashed_fold, stratified_fold_bounds,
                                        with_design)
from matchcast.operators.ranking import positions_within


def _frame(spark, x, y, fold):
    rows = [(x[i].tolist(), float(y[i]), int(fold[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "features array<double>, label double, fold int")


def _newton(x, y):
    xi = np.hstack([x, np.ones((len(y), 1))])
    w = np.zeros(xi.shape[1])
    pen = np.ones_like(w)
    pen[-1] = 0
    for _ in range(200):
        p = 1 / (1 + np.exp(-(xi @ w)))
        g = xi.T @ (p - y) + pen * w
        h = (xi * (p * (1 - p))[:, None]).T @ xi + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_matches_newton_per_fold(spark):
    rng = np.random.default_rng(3)
    n, p = 400, 6
    x = rng.normal(size=(n, p)) * [1, 10, 100, 0.1, 1, 1000] + [0, 1500, 2000, 0, 0, 0]
    logits = x @ np.array([0.5, 0.02, 0.0, 3.0, -1.0, 0.001]) - 30
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    fold = np.arange(n) % 3
    df = _frame(spark, x, y, fold)
    membership = F.concat(F.filter(F.array(*[F.lit(f) for f in range(3)]), lambda f: f != F.col("fold")),
                          F.array(F.lit(3)))
    fits = glm.fit_logistic(df, p, membership)
    for m in range(4):
        mask = fold != m
        w = _newton(x[mask], y[mask])
        probs = 1 / (1 + np.exp(-(x @ fits[m].coef + fits[m].intercept)))
        ref = 1 / (1 + np.exp(-(np.hstack([x, np.ones((n, 1))]) @ w)))
        assert np.abs(probs - ref).max() < 1e-9
        assert fits[m].n == mask.sum()


def test_least_squares_min_norm_with_collinear_columns(spark):
    rng = np.random.default_rng(5)
    n = 300
    h, a = rng.normal(1500, 100, n), rng.normal(1500, 100, n)
    x = np.column_stack([h, a, h - a, rng.normal(size=n), rng.integers(0, 2, n)])
    y = 0.03 * (h - a) + 2 * x[:, 3] - x[:, 4] + rng.normal(size=n) * 0.1
    df = _frame(spark, x, y, np.zeros(n))
    fit = glm.fit_least_squares(df, x.shape[1], F.array(F.lit(0)))[0]
    xc = x - x.mean(0)
    beta, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
    assert np.abs(fit.coef - beta).max() < 1e-8
    pred = x @ fit.coef + fit.intercept
    assert np.abs(pred - (xc @ beta + y.mean())).max() < 1e-8


def test_planted_linear_label_is_recovered(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 4))
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + 7.0
    fit = glm.fit_least_squares(_frame(spark, x, y, np.zeros(500)), 4, F.array(F.lit(0)))[0]
    assert np.allclose(fit.coef, [1.0, -2.0, 0.5, 3.0], atol=1e-9)
    assert abs(fit.intercept - 7.0) < 1e-9


def _stratified_reference(labels, k):
    # unshuffled stratified k-fold: allocation by class from the sorted labels
    order = sorted(labels)
    classes = sorted(set(labels))
    alloc = {c: [sum(1 for v in order[f::k] if v == c) for f in range(k)] for c in classes}
    folds, seen = [], {c: 0 for c in classes}
    bounds = {c: np.cumsum([0] + alloc[c]) for c in classes}
    for v in labels:
        pos = seen[v]
        seen[v] += 1
        folds.append(int(np.searchsorted(bounds[v], pos, side="right") - 1))
    return folds


def test_stratified_folds_match_reference(spark):
    rng = random.Random(1)
    labels = [1 if rng.random() < 0.6 else 0 for _ in range(257)]
    counts = {0: labels.count(0), 1: labels.count(1)}
    bounds = stratified_fold_bounds(counts, 10)
    rows = [(i, float(v)) for i, v in enumerate(labels)]
    df = spark.createDataFrame(rows, "i int, label double")
    ranked = positions_within(df, ["label"], F.col("i"), [F.col("i")], "pos", buckets=4)
    got = ranked.withColumn("fold", fold_from_position(F.col("label"), F.col("pos") - 1,
                                                       {float(k): v for k, v in bounds.items()}))
    folds = [r.fold for r in got.orderBy("i").collect()]
    assert folds == _stratified_reference(labels, 10)


def test_hashed_folds_match_md5(spark):
    keys = [("2021-09-12", "ABC", "XYZ"), ("2022-01-02", "QQQ", "RRR")]
    df = spark.createDataFrame(keys, "d string, h string, a string")
    got = [r[0] for r in df.select(hashed_fold([F.col("d"), F.col("h"), F.col("a")], 1, 10)).collect()]
    want = [int(hashlib.md5(f"1|{d}|{h}|{a}".encode()).hexdigest()[:8], 16) % 10 for d, h, a in keys]
    assert got == want


@pytest.mark.parametrize("fn", ["row_number", "rank"])
def test_positions_within_match_a_window(spark, fn):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c"]), float(rng.randint(0, 40)), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v double, i int")
    f = getattr(F, fn)
    order = [F.col("v").desc(), F.col("i")] if fn == "row_number" else [F.col("v").desc()]
    got = positions_within(df, ["g"], -F.col("v"), order, "pos", fn=f, buckets=5)
    want = df.withColumn("pos", f().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_indicators_are_zero_for_null_and_unseen_ids(spark):
    spec = ModelSpec("m", "y", ("x",), (("home", "home", ("B", "C")), ("away", "away", ("A", "C"))))
    rows = [(1.0, "A", "C"), (2.0, "B", None), (3.0, "C", "C"), (4.0, None, "A"), (5.0, "Z", "Z"), (None, "B", "A")]
    df = with_design(spark.createDataFrame(rows, "x double, home string, away string").withColumn("y", F.lit(1)), spec)
    got = {r[0]: r[1] for r in df.select("x", dense_features(spec)).collect()}
    assert got == {1.0: [1, 0, 0, 0, 1], 2.0: [2, 1, 0, 0, 0], 3.0: [3, 0, 1, 0, 1], 4.0: [4, 0, 0, 1, 0], 5.0: [5, 0, 0, 0, 0], None: None}
    assert spec.feature_names == ["x", "home_B", "home_C", "away_A", "away_C"]


def test_the_plan_does_not_grow_with_the_levels(spark):
    """Neither the design nor the scores may spell out every team."""
    def length(n):
        levels = tuple(f"T{k:05}" for k in range(n))
        spec = ModelSpec("m", "y", ("x",), (("home", "home", levels),))
        df = with_design(spark.createDataFrame([(1.0, "T00001", 1)], "x double, home string, y int"), spec)
        fit = glm.Fit(np.ones(1 + n), 0.5, 1)
        scored = glm.score(df, fit, False, "out")
        assert scored.first()["out"] == 2.5
        return re.sub(r"[#_]\d+", "", scored._jdf.queryExecution().analyzed().toString())
    assert length(3000) == length(30)


def _games(n, teams, seed, label):
    """Made-up games: two strengths, their exact difference, a rest column, and home and away teams."""
    rng = np.random.default_rng(seed)
    strength = rng.normal(1500, 100, teams)
    home, away = rng.integers(0, teams, n), rng.integers(0, teams, n)
    home[:n // 5] = 0  # one team plays far more than others
    h, a = strength[home] + rng.normal(0, 30, n), strength[away] + rng.normal(0, 30, n)
    x = np.column_stack((h, a, h - a, rng.integers(4, 15, n)))
    z = 0.006 * (h - a) + 0.05 * (x[:, 3] - 9) + rng.normal(0, 0.3, teams)[home]
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(float) if label == "win" else 4 * z + rng.normal(0, 1, n)
    return x, home - 1, np.where(away > 0, away + teams - 2, -1), y


def _game_frame(spark, x, home, away, y):
    table = pa.table({"features": pa.array(list(x)), "hot": pa.array(np.column_stack((home, away)).astype(np.int32).tolist(), pa.list_(pa.int32())),
                      "label": y, "i": np.arange(len(y))})
    return spark.createDataFrame(table)


def _wide(x, home, away, teams):
    wide = np.zeros((len(x), x.shape[1] + 2 * (teams - 1)))
    wide[:, :x.shape[1]] = x
    for places in (home, away):
        rows = np.flatnonzero(places >= 0)
        wide[rows, x.shape[1] + places[rows]] = 1
    return wide


#: Every row trains model 7; all but every third train model 2.
MEMBERSHIP = "if(i % 3 > 0, array(2, 7), array(7))"


@pytest.mark.parametrize("dense", [0, 10_000])
def test_both_ways_to_fit_give_the_same_models(spark, monkeypatch, dense):
    monkeypatch.setattr(glm, "DENSE", dense)
    teams, n = 12, 1200
    for label, fitter in (("win", glm.fit_logistic), ("spread", glm.fit_least_squares)):
        x, home, away, y = _games(n, teams, 5, label)
        wide = _wide(x, home, away, teams)
        df = _game_frame(spark, x, home, away, y)
        fits = fitter(df, wide.shape[1], F.expr(MEMBERSHIP))
        assert fits.keys() == {2, 7}
        for model, own in ((2, np.arange(n) % 3 > 0), (7, np.ones(n, bool))):
            centred = wide - wide[own].mean(axis=0)
            if label == "win":
                expected = _newton(centred[own], y[own])[:-1]
            else:
                expected = np.linalg.lstsq(centred[own], y[own] - y[own].mean(), rcond=1e-11)[0]
            assert fits[model].n == own.sum()
            assert np.abs(fits[model].coef - expected).max() < 1e-6
        out = np.array([0, 2, 5, 20])  # two numbers and two teams
        less = fitter(df, wide.shape[1], F.expr(MEMBERSHIP), {9: (2, out)})[9]
        own, kept = np.arange(n) % 3 > 0, np.setdiff1d(np.arange(wide.shape[1]), out)
        x2 = wide[own][:, kept] - wide[own][:, kept].mean(axis=0)
        expected = _newton(x2, y[own])[:-1] if label == "win" else np.linalg.lstsq(x2, y[own] - y[own].mean(), rcond=1e-11)[0]
        assert np.abs(less.coef[kept] - expected).max() < 1e-6 and not less.coef[out].any()
        scored = glm.score_by_model(df.withColumn("m", F.lit(7)), fits, "m", False, "z").select("i", "z").toPandas().sort_values("i")
        assert np.abs(scored["z"] - (wide @ fits[7].coef + fits[7].intercept)).max() < 1e-9


@pytest.mark.parametrize("label", ["win", "spread"])
def test_partitions_without_games_add_nothing(spark, monkeypatch, label):
    monkeypatch.setattr(glm, "DENSE", 0)
    x, home, away, y = _games(60, 4, 3, label)
    df = _game_frame(spark, x, home, away, y)
    fitter, p = glm.fit_logistic if label == "win" else glm.fit_least_squares, x.shape[1] + 6
    fit = fitter(df.repartition(4, F.col("i") < 0), p, F.array(F.lit(0)))[0]  # all games in one of four
    monkeypatch.undo()
    same = fitter(df, p, F.array(F.lit(0)))[0]
    assert fit.n == 60 and np.abs(fit.coef - same.coef).max() < 1e-6


def test_models_without_some_features_share_the_passes(spark, monkeypatch):
    monkeypatch.setattr(glm, "DENSE", 0)
    passes, summed = [], sparse_fits._summed
    monkeypatch.setattr(sparse_fits, "_summed", lambda *given: passes.append(1) or summed(*given))
    x, home, away, y = _games(200, 4, 3, "spread")
    df, counts = _game_frame(spark, x, home, away, y), []
    for reduced in ({}, {k: (0, np.array([k])) for k in range(1, 7)}):
        passes.clear()
        assert len(glm.fit_least_squares(df, x.shape[1] + 6, F.array(F.lit(0)), reduced)) == 1 + len(reduced)
        counts.append(len(passes))
    assert counts[1] < 2 * counts[0]


def test_thousands_of_teams(spark):
    """2,000 teams: 4,002 features, for which no matrix of all pairs is built."""
    teams, n = 2000, 40_000
    x, home, away, y = _games(n, teams, 9, "win")
    p = x.shape[1] + 2 * (teams - 1)
    df = _game_frame(spark, x, home, away, y).repartition(8)
    fit = glm.fit_logistic(df, p, F.array(F.lit(0)))[0]
    hot = np.column_stack((home, away))
    own = np.append(fit.coef[x.shape[1]:], 0)
    error = 1 / (1 + np.exp(-(x @ fit.coef[:4] + own[hot].sum(axis=1) + fit.intercept))) - y
    slope = np.append((x - x.mean(axis=0)).T @ error, sum(np.bincount(np.where(h < 0, p - 4, h), error, p - 3)[:-1] for h in hot.T))
    assert np.abs(slope + fit.coef).max() < 1e-4 and abs(error.sum()) < 1e-6  # the only place without a slope


def test_the_win_model_settles_with_200_000_games(spark):
    """Rounding grows with the rows and must not keep the fit from ending."""
    teams, n = 32, 200_000
    x, home, away, y = _games(n, teams, 2, "win")
    wide = _wide(x, home, away, teams)
    fit = glm.fit_logistic(_game_frame(spark, x, home, away, y).repartition(8), wide.shape[1], F.array(F.lit(0)))[0]
    expected = _newton(wide - wide.mean(axis=0), y)
    assert np.abs(fit.coef - expected[:-1]).max() < 1e-7 and fit.iterations < 20


def test_winner_pick_at_and_around_one_half(spark):
    from matchcast.plans.forecast import _win_outputs
    df = spark.createDataFrame([("H", "A", 0.7), ("H", "A", 0.5), ("H", "A", 0.3), ("H", "A", None)],
                               "team_home_id string, team_away_id string, home_team_win_probability double")
    got = [(r.predicted_winner, r.win_probability) for r in _win_outputs(df).collect()]
    assert got[0] == ("H", 0.7) and got[1] == ("A", 0.5) and got[2][0] == "A"
    assert abs(got[2][1] - 0.7) < 1e-12 and got[3] == (None, None)


def test_null_period_keys_train_and_holdout_scores(spark):
    from matchcast.plans import forecast
    from matchcast.sources.tables import Tables
    from tests.conftest import folder
    t = Tables(spark, folder("sf0.01"))
    f = forecast.feature_table(t)
    key = "2021_5"
    rows = forecast.training_rows(t, "spread", key)
    assert rows.filter(F.col("season_week") == key).count() == 0
    nulls = f.filter(F.col("season_week").isNull() & F.col("home_team_spread").isNotNull()).count()
    assert rows.filter(F.col("season_week").isNull()).count() <= nulls
    split = {r.model: r for r in forecast.period_holdout_split(t, holdout=key).collect()}
    assert split["spread"].n_train == rows.count()
    assert split["spread"].n_score == f.filter(F.col("season_week") == key).count()
