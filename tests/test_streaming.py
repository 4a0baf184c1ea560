"""Streaming and incremental jobs over made-up arrivals, checked against the
batch results over all rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from matchcast.plans import form
from matchcast.sources.tables import read_table
from matchcast.streaming import incremental, lines, plays, source
from matchcast.workspace import checkpoint_root
from tests.conftest import folder, rows_equal

PLAY_SCHEMA = ("play_id bigint, game_id string, season int, week int, posteam string, "
               "defteam string, play_type string, rush_attempt int, pass_attempt int, "
               "epa double, desc string, loaded_at timestamp")


def _run(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _play(pid, team, week, rush, epa, day):
    return (pid, f"2022_{week:02d}_{team}_Z", 2022, week, team, "Z", "run", rush, 1 - rush, epa,
            "made-up play", dt.datetime(2022, 9, day))


def test_stream_counts_a_late_copy_once_and_survives_a_restart(spark):
    run = _run(spark, "stream")
    batches = [
        [_play(1, "A", 1, 1, 0.5, 10), _play(2, "A", 1, 0, -0.5, 10)],
        [_play(3, "B", 2, 1, 1.0, 17), _play(1, "A", 1, 1, 0.5, 10)],   # copy of play 1
        [_play(4, "A", 1, 1, float("nan"), 30)],                        # late play of week 1
    ]
    schema = spark.createDataFrame([], PLAY_SCHEMA).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PLAY_SCHEMA).write.parquet(f"{run}/landing/b={i}")
        q = plays.start_team_week_epa(plays.play_stream(spark, f"{run}/landing", schema),
                                      f"{run}/out", f"{run}/ck")
        q.awaitTermination()
    got = plays.read_team_week_epa(spark, f"{run}/out")
    every = spark.createDataFrame([r for b in batches for r in b], PLAY_SCHEMA)
    from matchcast.plans.form import team_week_epa
    from matchcast.sources.tables import Tables

    class Fixed(Tables):
        plays = every
    want = team_week_epa(Fixed(spark, run))
    ok, why = rows_equal(got.collect(), want.select(*got.columns).collect())
    assert ok, why
    a = {r.series: r for r in got.filter("team = 'A'").collect()}
    assert a["rushing_offense"].n_plays == 2 and a["rushing_offense"].epa == 0.5


def test_latest_line_keeps_the_newest_correction(spark):
    run = _run(spark, "lines")
    schema = ("schedule_date date, team_home string, team_away string, home_team_spread double, "
              "over_under_line double, updated_at timestamp")
    d = dt.date(2022, 9, 11)
    batches = [[(d, "H", "A", -3.0, 44.0, dt.datetime(2022, 9, 5))],
               [(d, "H", "A", -4.0, None, dt.datetime(2022, 9, 7))],
               [(d, "H", "A", -9.0, 40.0, dt.datetime(2022, 9, 6))]]   # older, arrives last
    sch = spark.createDataFrame([], schema).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{run}/landing/b={i}")
        q = lines.start_latest_lines(lines.correction_stream(spark, f"{run}/landing", sch),
                                     f"{run}/out", f"{run}/ck")
        q.awaitTermination()
    row = lines.read_latest_lines(spark, f"{run}/out").first()
    assert (row.home_team_spread, row.over_under_line, row.n_versions) == (-4.0, None, 3)


def test_many_small_files_make_one_batch(spark):
    run = _run(spark, "small-files")
    rows = [_play(i, "AB"[i % 2], 1, i % 3 % 2, 0.5, 10) for i in range(24)]
    df = spark.createDataFrame(rows, PLAY_SCHEMA)
    df.repartition(6, "play_id").write.parquet(f"{run}/landing/b=0")
    before = {key: spark.conf.get(key, None) for key in (*source.STATE, source.PARTITIONS)}
    q = plays.start_game_play_counts(plays.play_stream(spark, f"{run}/landing", df.schema), f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    assert {key: spark.conf.get(key, None) for key in before} == before
    assert [p.numInputRows for p in q.recentProgress if p.numInputRows] == [24]
    assert {r.game_id[8]: (r.n_plays, r.n_rush) for r in plays.read_game_play_counts(spark, f"{run}/out").collect()} == \
        {"A": (12, 4), "B": (12, 4)}


def test_game_counts_keep_one_state_row_for_each_game(spark):
    run = _run(spark, "game-state")
    early = [_play(i, "AB"[i % 2], 1, i % 3 % 2, 0.5, 10) for i in range(24)]
    copies_and_one_more = early[:6] + [_play(24, "A", 1, 1, 0.5, 12)]
    schema = spark.createDataFrame([], PLAY_SCHEMA).schema
    for i, (rows, games) in enumerate(((early, 2), (copies_and_one_more, 2))):
        spark.createDataFrame(rows, PLAY_SCHEMA).write.parquet(f"{run}/landing/b={i}")
        q = plays.start_game_play_counts(plays.play_stream(spark, f"{run}/landing", schema), f"{run}/out", f"{run}/ck")
        q.awaitTermination()
        assert sum(op.numRowsUpdated for p in q.recentProgress for op in p.stateOperators if p.numInputRows) == games
    got = {r.game_id[8]: (r.n_plays, r.n_rush, r.n_pass, r.last_loaded_at.day) for r in plays.read_game_play_counts(spark, f"{run}/out").collect()}
    assert got == {"A": (13, 5, 8, 12), "B": (12, 4, 8, 10)}


def test_ingest_writes_few_files_for_each_season(spark, monkeypatch):
    monkeypatch.setattr(plays, "FILES", 1)
    run = _run(spark, "ingest-files")
    rows = [(*_play(i, "A", 1, 1, 0.5, 10)[:2], 2000 + i % 2, *_play(i, "A", 1, 1, 0.5, 10)[3:]) for i in range(400)]
    df = spark.createDataFrame(rows, PLAY_SCHEMA).selectExpr("*", "'REG' season_type", "date'2022-09-10' game_date", "'A' home_team", "'Z' away_team")
    df.write.parquet(f"{run}/landing/b=0")
    for q in plays.start_play_ingest(plays.play_stream(spark, f"{run}/landing", df.schema), f"{run}/clean", f"{run}/bad", f"{run}/ck"):
        q.awaitTermination()
    clean = spark.read.parquet(f"{run}/clean")
    assert clean.count() == 400
    assert clean.select(F.input_file_name()).distinct().count() == 2


def test_incremental_refresh_equals_full_recompute(spark):
    path = folder("sf0.001")
    p = read_table(spark, path, "plays")
    root = _run(spark, "form")
    cuts = p.select(F.percentile_approx("loaded_at", [0.3, 0.7, 0.9]).alias("q")).first()["q"]
    for cut in cuts:
        incremental.refresh_form(spark, p, root, until=cut)
    # a rerun with nothing new changes nothing
    before = incremental.read_form(spark, root).collect()
    incremental.refresh_form(spark, p, root, until=cuts[-1])
    assert sorted(map(tuple, incremental.read_form(spark, root).collect()), key=repr) == \
        sorted(map(tuple, before), key=repr)
    final = incremental.refresh_form(spark, p, root)
    want = form.team_form_series(spark, path)
    ok, why = rows_equal(final.collect(), want.select(*final.columns).collect())
    assert ok, why
