"""Forecast plans against direct NumPy computations."""

import numpy as np
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.operators.models import dense_features, with_design
from matchcast.plans import forecast
from matchcast.sources.tables import Tables
from tests.conftest import folder


def test_design_matrix_order_and_indicators(spark):
    t = Tables(spark, folder("sf0.01"))
    key = forecast.default_holdout(t)
    spec = forecast.model_spec(t, "total")
    levels = forecast.kept_levels(t)
    dm = forecast.model_design_matrix(t, holdout=key).filter(
        (F.col("model") == "total") & (F.col("role") == "train")).first()
    row = forecast.feature_table(t).filter(
        (F.col("schedule_date") == dm.schedule_date) & (F.col("team_home_id") == dm.team_home_id)
        & (F.col("team_away_id") == dm.team_away_id)).first()
    numeric = [float(row[c]) for c in forecast.SHARED_NUMERIC + presets.MODELS["total"]["extra"]]
    home = [1.0 if row.team_home_id == lv else 0.0 for lv in levels["home"]]
    away = [1.0 if row.team_away_id == lv else 0.0 for lv in levels["away"]]
    assert dm.features == numeric + home + away
    assert len(dm.features) == len(spec.feature_names)
    assert dm.label == row.over_under_line


def test_backtest_period_matches_a_direct_fit(spark):
    t = Tables(spark, folder("sf0.01"))
    back = forecast.weekly_backtest(t).filter(F.col("predicted_home_spread").isNotNull()).toPandas()
    assert len(back)
    period = back["season_week"].value_counts().index[0]
    spec = forecast.model_spec(t, "spread")
    d = with_design(forecast.feature_table(t), spec).select(
        "schedule_date", "team_home_id", "team_away_id", "season_week", dense_features(spec).alias("features"), "label").toPandas()
    start = d.loc[d.season_week == period, "schedule_date"].min()
    train = d[(d.schedule_date < start) & d.features.notna() & d.label.notna()]
    x = np.vstack(train.features.to_numpy())
    y = train.label.to_numpy()
    xc = x - x.mean(0)
    beta, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
    rows = back[back.season_week == period].merge(d, on=["schedule_date", "team_home_id", "team_away_id"])
    pred = (np.vstack(rows.features.to_numpy()) - x.mean(0)) @ beta + y.mean()
    assert np.abs(pred - rows.predicted_home_spread.to_numpy()).max() < 1e-6
