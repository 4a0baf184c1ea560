"""Unusual periods: weeks beyond the usual season, no open period, week 0."""

from __future__ import annotations

from matchcast.operators.series import dynamic_span_mean
from matchcast.plans import forecast, ingest, reports
from matchcast.sources.tables import Tables

from .conftest import folder


def test_span_of_any_week(spark):
    values = [float(i % 7) for i in range(40)]
    rows = [("A", 2020, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "team string, season int, week int, epa double")
    got = dynamic_span_mean(df, ["team"], ["season", "week"], "epa", df["week"] + 10, None, "mean")
    for row in got.collect():
        rate = (row["week"] + 9) / (row["week"] + 11)
        weights = [rate ** (row["week"] - 1 - j) for j in range(row["week"])]
        want = sum(w * v for w, v in zip(weights, values)) / sum(weights)
        assert abs(row["mean"] - want) < 1e-9


def test_forecast_without_an_open_period(spark, tmp_path):
    report = forecast.run_weekly_forecast(spark, folder("sf0.01"), out=str(tmp_path / "forecast"))
    assert report.count() == 0 and len(report.columns) == 11
    assert spark.read.parquet(str(tmp_path / "forecast" / "cv_metrics")).count() > 0


def test_no_bye_for_a_team_seen_in_week_0_only(spark, monkeypatch):
    games = spark.createDataFrame([(2020, 0, "A", "B"), (2020, 1, "C", "D"), (2020, 3, "C", "D")],
                                  "schedule_season int, schedule_week int, team_home_id string, team_away_id string")
    monkeypatch.setattr(reports, "clean_schedule", lambda t: games)
    byes = reports.team_bye_weeks(Tables(spark, folder("sf0.001"))).collect()
    assert {(r["team_id"], r["week"]) for r in byes} == {("C", 2), ("D", 2)}


def test_corrected_season_leaves_no_old_quarantine(spark, tmp_path):
    plays = Tables(spark, folder("sf0.001")).plays.limit(20).checkpoint()
    season = plays.first()["season"]
    plays = plays.where(plays["season"] == season)
    table, aside = str(tmp_path / "clean"), str(tmp_path / "aside")
    broken = plays.withColumn("game_id", plays["desc"].substr(0, 0)).replace("", None, subset=["game_id"])
    ingest.ingest_plays(broken, table, aside)
    assert spark.read.parquet(aside).count() > 0
    ingest.ingest_plays(plays.where("game_id is not null"), table, aside)
    assert spark.read.parquet(aside).count() == 0
