"""Column expressions on the worked edge cases of the game table."""

import datetime as dt

from pyspark.sql import functions as F

from matchcast.functions import football as fb
from matchcast.functions.columns import int_text, nan_to_null


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_week_number_labels(spark):
    rows = [("WildCard", 2020), ("Wildcard", 2021), ("SuperBowl", 2022), ("7", 2022),
            ("wildcard", 2022), ("Wild Card", 2019), (" 7 ", 2021), ("Week 7", 2021),
            (None, 2021), ("Division", 2020), ("Conference", 2021), ("+3", 2020), ("-2", 2020),
            ("99999999999", 2020), ("DIVISION", 2021)]
    got = _eval(spark, rows, "label string, season int", fb.week_number("label", "season"))
    assert got == [18, 19, 22, 7, None, None, 7, None, None, 19, 21, 3, -2, None, None]


def test_outcome_winner_margin(spark):
    rows = [(20, 20), (24, 20), (17, 21), (None, 20), (20, None)]
    df = spark.createDataFrame(rows, "h int, a int")
    got = df.select(fb.home_win("h", "a"), fb.winner(F.lit("H"), F.lit("A"), "h", "a"),
                    fb.margin("h", "a"), (F.col("h") + F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(0, "tie", 0, 40), (1, "H", 4, 44), (0, "A", 4, 38),
                                       (None, None, None, None), (None, None, None, None)]


def test_home_signed_spread(spark):
    rows = [("HOM", -3.5), ("AWY", -3.5), ("PICK", 0.0), ("XYZ", -3.5), ("  HOM ", -2.0), (None, -1.0)]
    got = _eval(spark, rows, "fav string, s double",
                fb.home_signed_spread("fav", F.lit("HOM"), F.lit("AWY"), "s"))
    assert got == [-3.5, 3.5, 0.0, None, -2.0, None]


def test_cover_flags(spark):
    # a total exactly on the line is not under; a spread exactly on the number is not a cover
    rows = [(43, 44.0), (44, 44.0), (None, 44.0), (45, None)]
    assert _eval(spark, rows, "t int, l double", fb.under_cover("t", "l")) == [1, 0, None, None]
    rows = [(-3.0, 24, 20), (-3.0, 23, 20), (None, 23, 20), (2.5, 20, 22)]
    assert _eval(spark, rows, "s double, h int, a int", fb.home_cover("s", "h", "a")) == [1, 0, None, 1]


def test_period_key(spark):
    rows = [(2022, "Conference"), (2022, None), (2021, "7")]
    assert _eval(spark, rows, "s int, w string", fb.period_key("s", "w")) == \
        ["2022_Conference", "2022", "2021_7"]


def test_record_parts(spark):
    rows = [("10-5-1",), ("10-6",), ("7-3-",), (" 7-3",), ("7–3",), ("--",), (None,), ("1-2-3-4",)]
    df = spark.createDataFrame(rows, "r string")
    got = [tuple(r) for r in df.select(*[fb.record_part("r", i) for i in (1, 2, 3)]).collect()]
    assert got == [(10, 5, 1), (10, 6, None), (7, 3, None), (7, 3, None), (None, None, None),
                   (None, None, None), (None, None, None), (1, 2, 3)]


def test_int_text_and_nan(spark):
    assert _eval(spark, [("12",), (" 4",), ("x1",), ("",)], "t string", int_text("t")) == [12, 4, None, None]
    got = _eval(spark, [(1.5,), (float("nan"),), (None,)], "v double", nan_to_null("v"))
    assert got == [1.5, None, None]


def test_dates_stay_dates(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 2),)], "d date")
    assert df.select(fb.period_key(F.year("d"), F.lit("1"))).first()[0] == "2022_1"
