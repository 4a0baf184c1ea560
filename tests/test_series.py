"""Series operators against the worked examples and a brute-force oracle."""

import math
import random

import pytest
from pyspark.sql import functions as F

from matchcast.operators.series import blended_score_forecast, dynamic_span_mean, forecast_horizon


def test_score_forecast_worked_example(spark):
    rows = [("T", 2021, 14, 20), ("T", 2021, 15, 30), ("T", 2021, 16, 10), ("T", 2021, 17, 24),
            ("T", 2021, 18, 17), ("T", 2021, 19, 35), ("T", 2022, 1, 7), ("T", 2022, 2, 28),
            ("T", 2022, 3, None), ("T", 2022, 4, None)]
    df = spark.createDataFrame(rows, "team string, season int, week int, score bigint")
    out = blended_score_forecast(df, "team", "season", "week", "score").orderBy("season", "week")
    got = [(r.sma, r.ewma_type1, r.ewma_type2, r.score_forecast) for r in out.collect()]
    expected = [(20.0, None, None, None), (25.0, 24.0, None, 24.0), (20.0, 19.0, 18.4, 19.0),
                (21.0, 21.6, 21.0, 18.4), (20.2, 19.4, 19.76, 21.0), (23.2, 26.12, 25.64, 19.76),
                (7.0, 16.72, 18.47, 25.64), (17.5, 15.4, 21.23, 18.47), (17.5, None, None, 21.23),
                (17.5, None, None, None)]
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-9), (g, e)


def test_score_forecast_without_leak(spark):
    rows = [("T", 2021, 1, 20), ("T", 2021, 2, 30), ("T", 2021, 3, 10), ("T", 2021, 4, 24)]
    df = spark.createDataFrame(rows, "team string, season int, week int, score bigint")
    out = blended_score_forecast(df, "team", "season", "week", "score", leak=False).orderBy("week")
    assert [r.score_forecast for r in out.collect()] == [None, None, None, 18.4]


def _brute(values, weeks, floor=10):
    # direct definition: every row reweights the whole earlier history
    shifted = [None] + values[:-1]
    out = []
    for i in range(len(values)):
        s = max(weeks[i], floor)
        r = (s - 1) / (s + 1)
        num = sum(r ** (i - j) * shifted[j] for j in range(i + 1) if shifted[j] is not None)
        den = sum(r ** (i - j) for j in range(i + 1) if shifted[j] is not None)
        out.append(num / den if den else None)
    return out


def _dynamic(spark, rows, block_rows=None):
    df = spark.createDataFrame(rows, "team string, season int, week int, epa double")
    from pyspark.sql import Window
    w = Window.partitionBy("team").orderBy("season", "week")
    df = df.withColumn("shifted", F.lag("epa").over(w))
    span = F.greatest(F.col("week"), F.lit(10))
    return dynamic_span_mean(df, ["team"], ["season", "week"], "shifted", span, range(10, 24), "v",
                             block_rows=block_rows)


def test_dynamic_span_worked_example(spark):
    rows = [("T", 2021, 9, 0.1), ("T", 2021, 10, -0.2), ("T", 2021, 12, 0.3), ("T", 2021, 13, None),
            ("T", 2021, 18, 0.5), ("T", 2022, 1, -0.1), ("T", 2022, 2, None)]
    got = [r.v for r in _dynamic(spark, rows).orderBy("season", "week").collect()]
    expected = [None, 0.1, -0.0625, 0.077953, 0.074615, 0.238663, 0.132187]
    for a, b in zip(got, expected):
        assert (a is None and b is None) or abs(a - b) < 5e-7, (got, expected)


@pytest.mark.parametrize("block_rows", [None, 7])
def test_dynamic_span_matches_brute_force(spark, block_rows):
    rng = random.Random(7)
    rows, expect = [], {}
    for team in ["A", "B", "C"]:
        seq = []
        for season in (2020, 2021, 2022):
            for week in range(1, 23):
                if rng.random() < 0.15:
                    continue  # a bye: no row
                v = None if rng.random() < 0.2 else rng.uniform(-1, 1)
                seq.append((season, week, v))
        rows += [(team, s, w, v) for s, w, v in seq]
        expect[team] = _brute([v for _, _, v in seq], [w for _, w, _ in seq])
    # with blocks of 7 rows, a mean draws on many blocks
    out = _dynamic(spark, rows, block_rows).orderBy("team", "season", "week").collect()
    for team in expect:
        got = [r.v for r in out if r.team == team]
        for a, b in zip(got, expect[team]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_dynamic_span_of_long_history_with_gaps(spark):
    """5,000 rows whose weights would overflow a double in one running sum."""
    rng = random.Random(3)
    values = [None if 2900 < i < 3600 or rng.random() < 0.2 else rng.uniform(-1, 1) for i in range(5000)]
    spans = [10 if i % 2 else 60 for i in range(5000)]
    df = spark.createDataFrame(list(zip(range(5000), values, spans)), "at int, x double, s int").withColumn("team", F.lit("T"))
    out = dynamic_span_mean(df, ["team"], ["at"], "x", F.col("s"), [10, 60], "v").orderBy("at").collect()
    sums = {10: [0.0, 0.0], 60: [0.0, 0.0]}
    for row in out:
        for s, total in sums.items():
            r = (s - 1) / (s + 1)
            total[:] = [t * r + n for t, n in zip(total, (0, 0) if row.x is None else (row.x, 1))]
        value, weight = sums[row.s]
        assert (row.v is None) if weight == 0 else math.isclose(row.v, value / weight, rel_tol=1e-9, abs_tol=1e-12)


def test_dynamic_span_rejects_unlisted_span(spark):
    df = spark.createDataFrame([("T", 2021, 30, 0.1)], "team string, season int, week int, epa double")
    out = dynamic_span_mean(df, ["team"], ["season", "week"], "epa", F.col("week"), range(10, 24), "v")
    with pytest.raises(Exception):
        out.collect()


def test_horizon_edge_cases(spark):
    # teams last seen in week 20, week 18 and the previous season
    rows = [("s", "A", 2022, 20), ("s", "B", 2022, 18), ("s", "C", 2021, 17), ("s", "A", 2022, 19)]
    df = spark.createDataFrame(rows, "series string, team string, season int, week int")
    got = sorted(tuple(r) for r in forecast_horizon(df, ["series"], "team").collect())
    assert got == [("s", "A", 2022, 20, 21), ("s", "B", 2022, 18, 21)]


def test_latest_by_breaks_ties_with_nulls_lowest(spark):
    from matchcast.operators.relational import latest_by
    rows = [("g", 2, 1.0, None), ("g", 2, None, 9.0), ("g", 1, 5.0, 5.0),
            ("h", 3, -1.0, 40.0), ("h", 3, -1.0, None)]
    df = spark.createDataFrame(rows, "k string, t int, s double, o double")
    got = sorted(tuple(r) for r in latest_by(df, ["k"], [F.col("t"), F.col("s"), F.col("o")]).collect())
    assert got == [("g", 2, 1.0, None), ("h", 3, -1.0, 40.0)]
