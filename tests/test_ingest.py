"""Loading: per-season layouts, quarantine, season replacement, CSV round trip.

All rows here are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest


from matchcast.plans import ingest
from matchcast.sources.files import EXACT_CSV_WRITE, read_csv, read_layouts, write_csv
from matchcast.workspace import checkpoint_root

TS = dt.datetime(2022, 9, 12, 3, 0, 0)


def _scratch(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _play(pid, season=2022, week=1, rush=1, pas=0, epa=0.1, game="2022_01_A_B", desc="run left"):
    return (pid, game, season, week, "A", "B", "run", rush, pas, epa, desc, TS)


PLAY_SCHEMA = ("play_id bigint, game_id string, season int, week int, posteam string, "
               "defteam string, play_type string, rush_attempt int, pass_attempt int, "
               "epa double, desc string, loaded_at timestamp")


def test_read_layouts_matches_columns_by_name(spark):
    root = _scratch(spark)
    spark.createDataFrame([(1, "a", 2.0)], "play_id bigint, game_id string, epa double") \
        .write.parquet(f"{root}/2020")
    spark.createDataFrame([(3.5, "b", 2, "x")], "epa double, game_id string, play_id bigint, extra string") \
        .write.parquet(f"{root}/2021")
    df = read_layouts(spark, [f"{root}/2020", f"{root}/2021"])
    rows = sorted((r.play_id, r.game_id, r.epa, r.extra) for r in df.collect())
    assert rows == [(1, "a", 2.0, None), (2, "b", 3.5, "x")]


def test_ingest_quarantines_and_cleans(spark):
    rows = [_play(1), _play(1), _play(2, epa=float("nan")), _play(3, rush=2),
            _play(4, week=None), _play(5, game=None), _play(6, pas=None, desc="  Ünïcode  text ")]
    raw = spark.createDataFrame(rows, PLAY_SCHEMA)
    clean, bad = ingest.split_plays(raw)
    got = {r.play_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[2].epa is None
    assert got[6].desc == "  Ünïcode  text " and got[6].pass_attempt is None
    reasons = {r.play_id: r.reason for r in bad.collect()}
    assert reasons == {3: "rush_attempt not 0, 1 or NULL", 4: "missing week", 5: "missing game_id"}


def test_rerun_of_a_season_replaces_only_that_season(spark):
    root = f"{checkpoint_root(spark)}/test-ingest-{dt.datetime.now().timestamp()}"
    first = spark.createDataFrame([_play(1, 2021), _play(2, 2022)], PLAY_SCHEMA)
    ingest.ingest_plays(first, f"{root}/t", f"{root}/q")
    again = spark.createDataFrame([_play(3, 2022)], PLAY_SCHEMA)
    out = ingest.ingest_plays(again, f"{root}/t", f"{root}/q")
    assert sorted((r.season, r.play_id) for r in out.collect()) == [(2021, 1), (2022, 3)]


def test_csv_round_trip_keeps_nulls_and_doubles(spark):
    root = _scratch(spark)
    rows = [(dt.date(2022, 1, 2), "", None, 0.1 + 0.2, None), (dt.date(1999, 12, 31), None, "x,y", -1e-300, 5)]
    schema = "d date, s string, t string, v double, i int"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{root}/out")
    back = read_csv(spark, f"{root}/out", df.schema).collect()
    got = sorted([tuple(r) for r in back], key=repr)
    want = sorted(rows, key=repr)
    assert got == want


def test_game_table_export_matches_game_table(spark):
    from tests.conftest import folder
    from matchcast.plans import games
    out = ingest.game_table_export(spark, folder("sf0.001"))
    g = games.game_feature_table(spark, folder("sf0.001")).select(*out.columns)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, g.collect()), key=repr)


def test_read_layouts_of_headed_csv_seasons(spark):
    from pyspark.sql import types as T
    root = _scratch(spark)
    # made-up season files whose columns were reordered and extended over the years
    with open(f"{root}/2000.csv", "w") as f:
        f.write("play_id,epa,posteam\n1,0.5,AAA\n2,,BBB\n")
    with open(f"{root}/2001.csv", "w") as f:
        f.write("posteam,play_id,yards_gained,epa\nCCC,3,7,-1.25\n")
    schema = T.StructType([T.StructField("play_id", T.LongType()), T.StructField("posteam", T.StringType()),
                           T.StructField("epa", T.DoubleType()), T.StructField("yards_gained", T.IntegerType())])
    df = read_layouts(spark, [f"{root}/2000.csv", f"{root}/2001.csv"], fmt="csv", schema=schema, header=True)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "AAA", 0.5, None), (2, "BBB", None, None),
                                                      (3, "CCC", -1.25, 7)]


def test_a_folder_that_is_not_a_table_is_never_replaced(spark):
    import os
    from matchcast.sources.sinks import NotATableError, replace_table
    root = _scratch(spark)
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("kept")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(NotATableError):
        replace_table(df, root)
    assert open(os.path.join(root, "notes.txt")).read() == "kept"
    table = os.path.join(root, "t")
    replace_table(df, table)
    assert replace_table(spark.createDataFrame([(2,)], "x int"), table).first().x == 2


def test_season_files_keep_every_text_and_number(spark):
    # made-up texts that a careless CSV file would change
    texts = [None, "", " outer ", 'say "hi", then', "two\nlines", "a\r\nb", "c\rd", "\\N", "\\", '\\"', '"', "#x", "NULL", ",", "ü\t"]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22, 5e-324]
    rows = [(i, 2020, text, numbers[i % 5], TS.replace(microsecond=i)) for i, text in enumerate(texts)]
    schema = "play_id bigint, season int, desc string, epa double, loaded_at timestamp"
    root = _scratch(spark)
    both = spark.createDataFrame(rows, schema)
    both.coalesce(1).write.options(**EXACT_CSV_WRITE).csv(f"{root}/2020")
    (spark.createDataFrame([(99, float("nan"), 2021), (99, float("nan"), 2021)], "play_id bigint, epa double, season int")
     .write.options(**EXACT_CSV_WRITE).csv(f"{root}/2021"))
    found = ingest.load_season_files(spark, [f"{root}/2020", f"{root}/2021"]).select(*both.columns)
    expected = rows + [(99, 2021, None, None, None)] * 2
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_a_corrected_season_leaves_no_old_quarantine(spark):
    root = _scratch(spark)
    spark.createDataFrame([_play(1, 2021, rush=7), _play(2, 2022, rush=7)], PLAY_SCHEMA).write.parquet(f"{root}/old")
    columns = [c.split()[0] for c in PLAY_SCHEMA.split(", ")]
    spark.createDataFrame([_play(2, 2022)], PLAY_SCHEMA).select(*columns[::-1]).write.parquet(f"{root}/new")
    ingest.ingest_season_files(spark, [f"{root}/old"], f"{root}/t", f"{root}/q")
    out = ingest.ingest_season_files(spark, [f"{root}/new"], f"{root}/t", f"{root}/q")
    assert [r.play_id for r in out.collect()] == [2]
    assert [r.play_id for r in spark.read.parquet(f"{root}/q").collect()] == [1]
