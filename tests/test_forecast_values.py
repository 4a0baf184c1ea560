"""Every forecast result recomputed with NumPy from the stored feature table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from matchcast import presets
from matchcast.plans import forecast
from matchcast.plans.games import GAME_KEY
from matchcast.sources.tables import Tables
from tests.conftest import folder

HOLDOUT = "2021_5"
CLOSE = {"rel": 1e-6, "abs": 1e-7}


@pytest.fixture(scope="module")
def catalogue(spark):
    return Tables(spark, folder("sf0.01"))


@pytest.fixture(scope="module")
def games(catalogue):
    return forecast.feature_table(catalogue).toPandas()


def features(games: pd.DataFrame, model: str) -> tuple[list[str], np.ndarray]:
    """Column names and values: numbers first, then a 0 or 1 for each team but the first, home and away."""
    names = [c for trio in presets.GAME_PAIRS + presets.FORM_PAIRS for c in trio] + ["schedule_season", "schedule_week"]
    names += presets.MODELS[model]["extra"]
    columns = [games[c].to_numpy(float) for c in names]
    for side in ("home", "away"):
        for team in sorted(games[f"team_{side}_id"].dropna().unique())[1:]:
            names.append(f"{side}_{team}")
            columns.append((games[f"team_{side}_id"] == team).to_numpy(float))
    return names, np.column_stack(columns)


def fitted(model: str, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    mean = x.mean(axis=0)
    x = x - mean
    if model != "win":
        coef = np.linalg.lstsq(x, y - y.mean(), rcond=1e-12)[0]
        return coef, y.mean() - mean @ coef
    wide, w = np.column_stack((x, np.ones(len(x)))), np.zeros(x.shape[1] + 1)
    penalty = np.append(np.ones(x.shape[1]), 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-wide @ w))
        w -= np.linalg.solve((wide * (p * (1 - p))[:, None]).T @ wide + np.diag(penalty), wide.T @ (p - y) + penalty * w)
    return w[:-1], w[-1] - mean @ w[:-1]


def predicted(model: str, x: np.ndarray, coef: np.ndarray, intercept: float) -> np.ndarray:
    z = x @ coef + intercept
    return 1 / (1 + np.exp(-z)) if model == "win" else z


@pytest.fixture(scope="module")
def expected(catalogue, games):
    """Per model: coefficients, the holdout's predictions, and those out of fold."""
    out = {}
    for model in presets.MODELS:
        names, x = features(games, model)
        y = games[presets.MODELS[model]["label"]].to_numpy(float)
        known, held = ~np.isnan(x).any(axis=1), (games["season_week"] == HOLDOUT).to_numpy()
        train = known & ~np.isnan(y) & ~held
        coef, intercept = fitted(model, x[train], y[train])
        rows = games.loc[held, GAME_KEY].assign(value=np.where(known[held], predicted(model, x[held], coef, intercept), np.nan))
        folds = (forecast.stratified_folds(catalogue, holdout=HOLDOUT) if model == "win"
                 else forecast.shuffled_folds(catalogue, model=model, holdout=HOLDOUT)).toPandas()
        apart = games.loc[train, GAME_KEY].assign(place=np.flatnonzero(train)).merge(folds, on=GAME_KEY)
        assert len(apart) == train.sum()
        apart["label"] = y[apart["place"]]
        apart["prediction"] = 0.0
        for fold in range(presets.N_FOLDS):
            own = (apart["fold"] == fold).to_numpy()
            rest, at = apart["place"][~own], apart["place"][own]
            apart.loc[own, "prediction"] = predicted(model, x[at], *fitted(model, x[rest], y[rest]))
        out[model] = {"coefficients": dict(zip(names, coef)) | {"intercept": intercept}, "holdout": rows, "folds": apart}
    return out


def same(found, rows: pd.DataFrame, columns: dict[str, str]) -> None:
    """`columns` names a result's columns and those expected, game by game."""
    both = found.toPandas().merge(rows, on=GAME_KEY, suffixes=("", "_expected"))
    assert len(both) == len(rows) > 0
    for own, other in columns.items():
        assert both[own].to_numpy(float) == pytest.approx(both[other].to_numpy(float), nan_ok=True, **CLOSE)


def test_holdout_predictions(catalogue, expected):
    for query, model, column in ((forecast.win_probabilities, "win", "home_team_win_probability"),
                                 (forecast.spread_predictions, "spread", "predicted_home_spread"),
                                 (forecast.total_predictions, "total", "predicted_over_under_line")):
        same(query(catalogue, holdout=HOLDOUT), expected[model]["holdout"], {column: "value"})


def test_coefficients(catalogue, expected):
    found = {r["feature"]: r["coefficient"] for r in forecast.win_model_coefficients(catalogue, holdout=HOLDOUT).collect()}
    assert found == pytest.approx(expected["win"]["coefficients"], **CLOSE)
    rows = forecast.regression_coefficients(catalogue, holdout=HOLDOUT).collect()
    for model in ("spread", "total"):
        own = {r["feature"]: r["coefficient"] for r in rows if r["model"] == model}
        assert own == pytest.approx(expected[model]["coefficients"], rel=1e-5, abs=1e-6)


def test_predictions_out_of_fold_and_their_scores(catalogue, expected):
    found = forecast.out_of_fold_predictions(catalogue, holdout=HOLDOUT)
    means = {}
    for model in presets.MODELS:
        rows = expected[model]["folds"]
        same(found.where(found["model"] == model), rows, {"prediction": "prediction_expected", "fold": "fold_expected", "label": "label_expected"})
        by_fold = {}
        for fold, own in rows.groupby("fold"):
            miss = own["label"] - own["prediction"]
            if model == "win":
                by_fold[fold] = (len(own), ((own["prediction"] > 0.5) == (own["label"] == 1)).mean())
            else:
                by_fold[fold] = (len(own), miss.abs().mean(), 1 - (miss ** 2).sum() / ((own["label"] - own["label"].mean()) ** 2).sum())
        query = {"win": forecast.win_cv_accuracy, "spread": forecast.spread_cv_scores, "total": forecast.total_cv_scores}[model]
        scores = {r["fold"]: tuple(r)[1:] for r in query(catalogue, holdout=HOLDOUT).collect()}
        assert scores.keys() == by_fold.keys() == set(range(presets.N_FOLDS))
        for fold in by_fold:
            assert scores[fold] == pytest.approx(by_fold[fold], **CLOSE)
        for k, metric in enumerate(["accuracy"] if model == "win" else ["mae", "r2"]):
            means[model, metric] = np.mean([v[k + 1] for v in by_fold.values()])
    metrics = {(r["model"], r["metric"]): r["value"] for r in forecast.forecast_cv_metrics(catalogue, holdout=HOLDOUT).collect()}
    assert metrics == pytest.approx(means, **CLOSE)


def test_worth_of_feature_groups(catalogue, games, expected):
    """Separate fits without the group's columns give the same scores."""
    found = {tuple(r)[:3]: tuple(r)[3:] for r in forecast.feature_group_value(catalogue, holdout=HOLDOUT).collect()}
    assert len(found) == 7 + 2 * 7 + 2 * 8
    full = {(r["model"], r["metric"]): r["value"] for r in forecast.forecast_cv_metrics(catalogue, holdout=HOLDOUT).collect()}
    assert all(value[0] == full[model, metric] for (model, _, metric), value in found.items())
    groups = {
        ("win", "elo"): lambda c: "elo" in c, ("win", "team"): lambda c: c[:5] in ("home_", "away_") and len(c) == 8,
        ("win", "line"): lambda c: c == "home_team_spread", ("spread", "qb"): lambda c: "qb" in c,
        ("spread", "record"): lambda c: c.endswith(("wins", "losses")), ("total", "efficiency"): lambda c: "dvoa" in c,
        ("total", "form"): lambda c: "ewma_dynamic" in c or "_rush_" in c or "_pass_" in c, ("total", "score"): lambda c: c.startswith("score_"),
    }
    for (model, group), left_out in groups.items():
        names, x = features(games, model)
        x = x[:, [not left_out(c) for c in names]]
        rows, scores = expected[model]["folds"], []
        for _, own in rows.groupby("fold"):
            rest = rows.drop(own.index)
            guess = predicted(model, x[own["place"]], *fitted(model, x[rest["place"]], rest["label"].to_numpy()))
            scores.append(((guess > 0.5) == (own["label"] == 1)).mean() if model == "win" else np.abs(own["label"] - guess).mean())
        assert x.shape[1] < len(names)
        assert found[model, group, "accuracy" if model == "win" else "mae"][1] == pytest.approx(np.mean(scores), **CLOSE)


def test_reports(catalogue, games, expected):
    win, spread, total = (expected[m]["holdout"].set_index(GAME_KEY)["value"] for m in ("win", "spread", "total"))
    lines = games.set_index(GAME_KEY)
    key = lambda r: tuple(r[c] for c in GAME_KEY)
    rows = forecast.win_forecast_report(catalogue, holdout=HOLDOUT).collect()
    assert {key(r) for r in rows} == set(win.index)
    for r in rows + forecast.spread_forecast_report(catalogue, holdout=HOLDOUT).collect():
        p = win[key(r)]
        if np.isnan(p):
            assert r["predicted_winner"] is None and r["win_probability"] is None
            continue
        assert r["predicted_winner"] == (r["team_home_id"] if p > 0.5 else r["team_away_id"])
        assert r["win_probability"] == pytest.approx(max(p, 1 - p), **CLOSE)
        if "predicted_home_spread" in r:
            assert r["predicted_home_spread"] == pytest.approx(spread[key(r)], **CLOSE)
            assert r["home_team_spread"] == pytest.approx(lines["home_team_spread"][key(r)], nan_ok=True)

    edges = sorted(forecast.line_value_edges(catalogue, holdout=HOLDOUT).collect(), key=lambda r: r["rank"])
    known = [k for k in spread.index if not np.isnan(spread[k] - lines["home_team_spread"][k])]
    assert [r["rank"] for r in edges] == list(range(1, len(known) + 1)) and {key(r) for r in edges} == set(known)
    sizes = [abs(r["spread_edge"]) for r in edges]
    assert sizes == sorted(sizes, reverse=True)
    for r in edges:
        assert r["spread_edge"] == pytest.approx(spread[key(r)] - lines["home_team_spread"][key(r)], **CLOSE)
        assert r["total_edge"] == pytest.approx(total[key(r)] - lines["over_under_line"][key(r)], nan_ok=True, **CLOSE)


def test_calibration(catalogue, games):
    back = forecast.weekly_backtest(catalogue).toPandas().merge(games[[*GAME_KEY, "home_team_win"]], on=GAME_KEY)
    back = back.dropna(subset=["home_team_win_probability", "home_team_win"])
    back["bucket"] = np.minimum(np.floor(back["home_team_win_probability"] * 10), 9).astype(int)
    wanted = {b: (len(own), own["home_team_win_probability"].mean(), own["home_team_win"].mean()) for b, own in back.groupby("bucket")}
    found = {r["bucket"]: tuple(r)[1:] for r in forecast.forecast_calibration(catalogue).collect()}
    assert found.keys() == wanted.keys()
    for bucket in wanted:
        assert found[bucket] == pytest.approx(wanted[bucket])
