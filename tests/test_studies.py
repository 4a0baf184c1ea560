"""Bets and baselines over backtested games, recounted row by row."""

import math

import numpy as np
import pytest

from matchcast.plans import studies
from matchcast.plans.forecast import feature_table, weekly_backtest
from matchcast.plans.games import GAME_KEY
from matchcast.sources.tables import Tables
from tests.conftest import folder


@pytest.fixture(scope="module")
def catalogue(spark):
    return Tables(spark, folder("sf0.001"))


@pytest.fixture(scope="module")
def games(catalogue):
    rated = catalogue.ratings.selectExpr("date AS schedule_date", "team1 AS team_home_id", "team2 AS team_away_id",
                                         "elo_prob1").distinct()
    features = feature_table(catalogue).drop("season_week")
    return weekly_backtest(catalogue).join(features, GAME_KEY).join(rated, GAME_KEY, "left").collect()


def test_spread_edges(catalogue, games):
    counts = {}
    for g in games:
        if None in (g.predicted_home_spread, g.home_team_spread, g.score_home, g.score_away):
            continue
        edge = g.predicted_home_spread - g.home_team_spread
        ahead = g.score_home + g.home_team_spread - g.score_away
        if edge:
            gain = ahead if edge < 0 else -ahead
            counts.setdefault(int(abs(edge)), []).append((gain > 0) - (gain < 0))
    expected = {b: (len(v), v.count(1), v.count(-1), v.count(0)) for b, v in counts.items()}
    found = studies.spread_edge_backtest(catalogue).collect()
    assert expected and {r.bucket: (r.n_games, r.n_won, r.n_lost, r.n_push) for r in found} == expected
    for r in found:
        bets = r.n_won + r.n_lost
        assert r.win_share == (r.n_won / bets if bets else None)


def test_forecasters(catalogue, games):
    judged = [g for g in games if None not in (g.home_team_win_probability, g.home_team_win, g.elo_prob1)
              and g.home_team_spread]
    found = {r.forecaster: r for r in studies.forecast_vs_baselines(catalogue).collect()}
    picks = {"model": lambda g: g.home_team_win_probability > 0.5, "elo": lambda g: g.elo_prob1 > 0.5,
             "line": lambda g: g.home_team_spread < 0}
    assert judged and set(found) == set(picks)
    for name, pick in picks.items():
        assert found[name].n_games == len(judged)
        assert math.isclose(found[name].accuracy, sum(pick(g) == g.home_team_win for g in judged) / len(judged))
    brier = sum((g.elo_prob1 - g.home_team_win) ** 2 for g in judged) / len(judged)
    assert math.isclose(found["elo"].brier_score, brier) and found["line"].brier_score is None


def test_next_season_wins(catalogue):
    seasons = studies.season_strength(catalogue).collect()
    measures = ("win_share", "scored", "allowed", "elo")
    known = [r for r in seasons if None not in [r[m] for m in measures]]
    past = [r for r in known if r.next_win_share is not None]
    design = np.array([[1, *[r[m] for m in measures]] for r in past], float)
    weights = np.linalg.lstsq(design, np.array([r.next_win_share for r in past]), rcond=None)[0]
    last = max(r.season for r in seasons)
    found = {r.team_id: r for r in studies.next_season_wins(catalogue).collect()}
    assert past and set(found) == {r.team_id for r in seasons if r.season == last}
    for r in known:
        if r.season == last:
            share = min(1, max(0, weights @ [1, *[r[m] for m in measures]]))
            assert found[r.team_id].season == last + 1
            assert math.isclose(found[r.team_id].predicted_win_share, share, abs_tol=1e-8)
            assert math.isclose(found[r.team_id].predicted_wins, share * r.games, abs_tol=1e-7)
