"""The grouped transform against plain loops over each entity's rows."""

from __future__ import annotations

import math
import resource

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchcast.operators.grouped import earlier_means, grouped_transform
from matchcast.plans import form
from tests.conftest import folder


def balance(pieces):
    """A made-up rule that no window expresses: a running total that starts anew whenever it falls below zero."""
    total = 0.0
    for piece in pieces:
        found = []
        for x in piece["x"]:
            total = max(0.0, total + (0.0 if math.isnan(x) else x))
            found.append(total)
        yield pd.DataFrame({"total": found})


def looped(rows):
    """(key, order, total) by one loop over sorted rows."""
    out, total, last = [], 0.0, object()
    for a, b, at, x in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        total = max(0.0, (total if (a, b) == last else 0.0) + (x or 0.0))
        last = (a, b)
        out.append((a, b, at, total))
    return out


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_any_function_over_any_entity(spark, batch):
    rng = np.random.default_rng(3)
    rows = [(rng.choice(["p", "q", None]), int(rng.integers(2)) or None, i, None if i % 11 == 0 else float(rng.normal())) for i in range(600)]
    rows = [(None if a is None else str(a), b, i, x) for a, b, i, x in rows]
    df = spark.createDataFrame(rows, "a string, b int, at int, x double").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = grouped_transform(df.withColumn("total", F.lit("old")), ["a", "b"], ["at"], balance, "total double").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = lambda r: r[2]
    for own, plain in zip(sorted(((r["a"], r["b"], r["at"], r["total"]) for r in found), key=key), sorted(looped(rows), key=key), strict=True):
        assert own[:3] == plain[:3] and own[3] == pytest.approx(plain[3])


def test_an_empty_table_and_wrong_functions(spark):
    df = spark.range(100).withColumn("x", F.col("id") % 3)
    assert grouped_transform(df.limit(0), ["x"], ["id"], balance, "total double").count() == 0
    for wrong in (lambda pieces: iter(()), lambda pieces: (pd.DataFrame({"total": [1.0]}) for _ in pieces)):
        with pytest.raises(Exception, match="function"):
            grouped_transform(df, ["x"], ["id"], wrong, "total double").count()


def test_a_history_of_five_million_rows_needs_little_memory(spark):
    """One entity holds every row; the worker may not grow with it."""
    def measured(pieces):
        total, before = 0, resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        for piece in pieces:
            values = total + piece["x"].cumsum()
            total = int(values.iloc[-1])
            grown = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before
            yield pd.DataFrame({"total": values, "grown": grown})

    n = 5_000_000
    df = spark.range(n).select(F.lit("only").alias("team"), "id", (F.col("id") % 7).alias("x"))
    row = grouped_transform(df, ["team"], ["id"], measured, "total bigint, grown bigint").agg(
        F.max("total"), F.count("*"), F.max("grown")).first()
    assert row[0] == sum(i % 7 for i in range(n)) and row[1] == n
    assert row[2] < 100_000  # KB


def test_form_before_every_play(spark):
    path = folder("odd")
    plays = spark.read.parquet(f"{path}/plays.parquet").toPandas().drop_duplicates("play_id")
    plays = plays[plays["posteam"].notna() & ((plays["rush_attempt"] == 1) | (plays["pass_attempt"] == 1))]
    plays = plays.sort_values("play_id").sort_values("game_seconds_remaining", ascending=False, kind="stable")
    plays = plays.sort_values(["season", "week", "game_date", "game_id"], kind="stable")
    expected = {}
    for team, own in plays.groupby("posteam"):
        epa = own["epa"].to_numpy(float)
        for i, (play, week) in enumerate(zip(own["play_id"], own["week"])):
            r = (max(week, 10) - 1) / (max(week, 10) + 1)
            weights = np.where(np.isnan(epa[:i]), 0, r ** np.arange(i, 0, -1))
            value = (weights * np.nan_to_num(epa[:i])).sum() / weights.sum() if weights.any() else None
            expected[play] = (team, i + 1, value)
    found = {r["play_id"]: (r["posteam"], r["position"], r["value"]) for r in form.play_form(spark, path).collect()}
    assert found.keys() == expected.keys()
    for play, (team, position, value) in expected.items():
        assert found[play][:2] == (team, position)
        assert found[play][2] == (None if value is None else pytest.approx(value, rel=1e-9))
