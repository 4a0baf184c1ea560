"""Properties of the composed plans: laws, plan shape and written tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.operators.relational import pair_deltas
from matchcast.plans import audits, form, forecast, games, ingest
from matchcast.sources.tables import Tables
from tests.conftest import folder


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_table_scanned_once_and_no_python_or_cartesian(spark):
    weekly = _plan_text(form.team_week_epa(spark, folder("sf0.001")))
    assert weekly.count("FileScan parquet") == 1
    # the smoothed series read the checkpointed weekly table, not the plays
    series = _plan_text(form.team_form_series(spark, folder("sf0.001")))
    assert "plays.parquet" not in series
    for text in (weekly, series):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "SortAggregate" not in text


def test_play_scan_reads_only_needed_columns(spark):
    df = form.team_week_epa(spark, folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "desc" not in text.split("ReadSchema")[1].split("\n")[0]


def test_game_table_plan_has_no_cartesian_product(spark):
    text = _plan_text(games.game_feature_table(spark, folder("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_game_table_keys_unique_and_complete(spark):
    g = games.game_feature_table(spark, folder("odd"))
    assert g.count() == g.select(*games.GAME_KEY).distinct().count()
    assert g.filter(F.col("h_tot_wght_dvoa").isNull() | F.col("elo_home_pre").isNull()
                    | F.col("score_home_ewma").isNull() | F.col("score_away_ewma").isNull()).count() == 0
    assert len(g.columns) == 43


def test_swapping_sides_negates_deltas(spark):
    """Deltas of games whose home and away columns have changed places."""
    pairs = presets.GAME_PAIRS + presets.FORM_PAIRS
    full = form.matchup_form_features(spark, folder("sf0.001"))
    other = {h: a for h, a, _ in pairs} | {a: h for h, a, _ in pairs}
    swapped = pair_deltas(full.select(*games.GAME_KEY, *[F.col(c).alias(other[c]) for c in other]), pairs)
    before = {tuple(r)[:3]: tuple(r)[3:] for r in form.matchup_deltas(spark, folder("sf0.001")).collect()}
    after = {tuple(r)[:3]: tuple(r)[3:] for r in swapped.select(*games.GAME_KEY, *[d for _, _, d in pairs]).collect()}
    assert len(pairs) == 13 and before.keys() == after.keys()
    for key, deltas in before.items():
        assert after[key] == tuple(None if d is None else -d for d in deltas)
    assert any(d for deltas in before.values() for d in deltas)


def test_form_rows_never_use_their_own_week(spark):
    """Every smoothed value equals the weighted mean of the weeks before it."""
    rows = form.dynamic_span_epa(spark, folder("sf0.001")).toPandas().sort_values(["season", "week"])
    for _, own in rows.groupby(["series", "team"]):
        epa = own["epa"].to_numpy(float)
        for i, (span, value) in enumerate(zip(own["span"], own["ewma_dynamic_window"])):
            weights = np.where(np.isnan(epa[:i]), 0, ((span - 1) / (span + 1)) ** np.arange(i, 0, -1))
            expected = (weights * np.nan_to_num(epa[:i])).sum() / weights.sum() if weights.any() else np.nan
            assert value == pytest.approx(expected, nan_ok=True)


def known_form(plays, team, season, week, date):
    """The four form values of one side, from the plays known before a date, in a plain way."""
    plays = plays[(plays["loaded_at"] < date) & ((plays["season"] < season) | (plays["season"] == season) & (plays["week"] < week))]
    found, r = [], (max(week, 10) - 1) / (max(week, 10) + 1)
    for _, flag, side in presets.EPA_SERIES:
        own = plays[(plays[flag] == 1) & (plays[side] == team)]
        means = own.groupby(["season", "week"])["epa"].mean().sort_index().to_numpy(float)
        weights = np.where(np.isnan(means), 0, r ** np.arange(len(means), 0, -1))
        found.append((weights * np.nan_to_num(means)).sum() / weights.sum() if weights.any() else np.nan)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_form_as_known_before_each_game(spark, name):
    t = Tables(spark, folder(name))
    plays = t.plays.toPandas().drop_duplicates("play_id").replace({"posteam": {"LA": "LAR"}, "defteam": {"LA": "LAR"}})
    found = form.form_as_known(t).toPandas()
    weeks = games.game_feature_table(t).select(*games.GAME_KEY, "schedule_season", "schedule_week").toPandas()
    rows = found.merge(weeks, on=games.GAME_KEY)
    assert len(rows) == len(weeks) == len(found) > 0
    for row in rows.sample(min(len(rows), 60), random_state=1).to_dict("records"):
        for side in ("home", "away"):
            expected = known_form(plays, row[f"team_{side}_id"], row["schedule_season"], row["schedule_week"], pd.Timestamp(row["schedule_date"]))
            assert [row[f"{c}_{side}"] for c in form.FORM_COLUMNS] == pytest.approx(expected, nan_ok=True, rel=1e-9)


def test_late_plays_only_change_later_games(spark):
    """With every play on time, form as known is the form of the feature table; late ones change no earlier game."""
    on_time, late = Tables(spark, folder("sf0.001")), Tables(spark, folder("sf0.001"))
    plays = on_time.plays
    on_time.plays = plays.withColumn("loaded_at", F.col("game_date").cast("timestamp"))
    cut = plays.agg(F.percentile_approx(F.unix_date("game_date"), 0.5)).first()[0]
    moved = F.when(F.unix_date("game_date") == cut, F.timestamp_seconds((F.lit(cut) + 40) * 86400)).otherwise(F.col("game_date").cast("timestamp"))
    late.plays = plays.withColumn("loaded_at", moved)
    full = form.matchup_form_features(spark, folder("sf0.001")).select(*games.GAME_KEY, *form.FORM_SIDE_COLUMNS).toPandas()
    base, other = (form.form_as_known(t).toPandas().sort_values(games.GAME_KEY).reset_index(drop=True) for t in (on_time, late))
    both = base.merge(full, on=games.GAME_KEY, suffixes=("", "_full"))
    for c in form.FORM_SIDE_COLUMNS:
        given = both[both[f"{c}_full"].notna()]
        assert len(given) and given[c].to_numpy() == pytest.approx(given[f"{c}_full"].to_numpy())
    days = (pd.to_datetime(base["schedule_date"]) - pd.Timestamp(0)).dt.days
    apart = ~np.isclose(base[form.FORM_SIDE_COLUMNS], other[form.FORM_SIDE_COLUMNS], equal_nan=True).all(axis=1)
    assert apart.any() and days[apart].between(cut + 1, cut + 40).all()


def test_each_input_is_audited_in_one_scan(spark):
    text = _plan_text(audits.input_quality_report(spark, folder("sf0.001")))
    assert text.count("FileScan parquet") == len(audits.AUDITED_TABLES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_an_export_computes_its_table_once(spark, tmp_path):
    """A column that counts how often its rows are computed."""
    runs = spark.sparkContext.accumulator(0)
    count = F.udf(lambda week: runs.add(1) or week, "int").asNondeterministic()
    table = games.game_feature_table(spark, folder("sf0.001")).limit(50).checkpoint()
    back = ingest.export_game_table(table.withColumn("schedule_week", count("schedule_week")), str(tmp_path / "csv"))
    assert back.count() == runs.value == table.count() > 0


def test_odds_merge_is_idempotent(spark):
    t = Tables(spark, folder("odd"))
    once = games.odds_update_merge(t)
    again = games.merge_corrections(once.drop("home_team_spread_update"), games._chosen_corrections(t))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_weekly_report_covers_the_open_period(spark):
    t = Tables(spark, folder("sf0.001"))
    key = forecast.default_holdout(t)
    report = forecast.weekly_forecast_report(t, holdout=key).collect()
    games_in_period = forecast.feature_table(t).filter(F.col("season_week") == key).count()
    assert len(report) == games_in_period
    for r in report:
        if r.win_probability is not None:
            assert 0.5 <= r.win_probability <= 1.0
            assert r.predicted_winner in (r.team_home_id, r.team_away_id)


def test_cv_metrics_are_means_of_fold_scores(spark):
    t = Tables(spark, folder("sf0.01"))
    folds = forecast.spread_cv_scores(t).collect()
    metrics = {(r.model, r.metric): r.value for r in forecast.forecast_cv_metrics(t).collect()}
    assert len(folds) == 10
    assert math.isclose(metrics[("spread", "mae")], sum(r.mae for r in folds) / 10, rel_tol=1e-12)
    assert 0.0 <= metrics[("win", "accuracy")] <= 1.0


def test_lines_upsert_is_idempotent(spark):
    import uuid
    from matchcast.workspace import checkpoint_root
    path = f"{checkpoint_root(spark)}/test-lines-{uuid.uuid4().hex[:8]}"
    first = games.upsert_lines(spark, folder("odd"), path).collect()
    second = games.upsert_lines(spark, folder("odd"), path).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    want = games.odds_update_merge(spark, folder("odd")).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, want), key=repr)


def test_an_interrupted_upsert_leaves_the_stored_lines(spark):
    import uuid
    from matchcast.sources.sinks import read_latest
    from matchcast.workspace import checkpoint_root
    path = f"{checkpoint_root(spark)}/test-lines-{uuid.uuid4().hex[:8]}"
    stored = games.upsert_lines(spark, folder("odd"), path)
    # a write that stopped before its end has data but no mark
    stored.limit(1).write.parquet(f"{path}/v=2")
    assert read_latest(spark, path).count() == stored.count()
    again = games.upsert_lines(spark, folder("odd"), path)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
