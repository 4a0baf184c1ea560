"""Property tests for the series operators."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchcast.operators.series import blended_score_forecast, dynamic_span_mean

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

weeks = st.lists(st.tuples(st.integers(2020, 2022), st.integers(1, 22),
                           st.one_of(st.none(), st.integers(0, 60))),
                 min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


def _span_rows(spark, rows, parts):
    df = spark.createDataFrame([("T", s, w, None if v is None else v / 10.0) for s, w, v in rows],
                               "team string, season int, week int, epa double").repartition(parts)
    w = Window.partitionBy("team").orderBy("season", "week")
    df = df.withColumn("shifted", F.lag("epa").over(w))
    out = dynamic_span_mean(df, ["team"], ["season", "week"], "shifted",
                            F.greatest(F.col("week"), F.lit(10)), range(10, 24), "v")
    return {(r.season, r.week): r.v for r in out.collect()}


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@SETTINGS
@given(rows=weeks, parts=st.integers(1, 5))
def test_dynamic_span_ignores_row_order_and_partitioning(spark, rows, parts):
    one = _span_rows(spark, rows, 1)
    other = _span_rows(spark, list(reversed(rows)), parts)
    assert one.keys() == other.keys() and all(_same(one[k], other[k]) for k in one)


@SETTINGS
@given(rows=weeks, pick=st.integers(0, 39), new=st.integers(0, 60))
def test_changing_a_week_never_changes_that_week_or_earlier(spark, rows, pick, new):
    rows = sorted(rows)
    k = pick % len(rows)
    changed = list(rows)
    changed[k] = (rows[k][0], rows[k][1], new)
    a, b = _span_rows(spark, rows, 2), _span_rows(spark, changed, 3)
    for i, (s, w, _) in enumerate(rows):
        if i <= k:
            assert _same(a[(s, w)], b[(s, w)])


@SETTINGS
@given(rows=weeks, parts=st.integers(1, 4))
def test_score_forecast_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame([("T", s, w, v) for s, w, v in rows],
                               "team string, season int, week int, score bigint")
    a = {(r.season, r.week): r.score_forecast for r in
         blended_score_forecast(df.repartition(parts), "team", "season", "week", "score").collect()}
    b = {(r.season, r.week): r.score_forecast for r in
         blended_score_forecast(df.coalesce(1), "team", "season", "week", "score").collect()}
    assert a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
