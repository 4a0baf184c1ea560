"""Approximate queries stay within their stated error of the exact values."""

import math

import numpy as np
from pyspark.sql import functions as F

from matchcast.plans import forecast, reports
from matchcast.sources.tables import Tables
from tests.conftest import folder


def _rank_ok(values, q, p, tol=0.01):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    target = math.ceil(p * n)
    # 1-based ranks held by q among the sorted values
    lo = int(np.searchsorted(values, q, side="left")) + 1
    hi = int(np.searchsorted(values, q, side="right"))
    return q in values and (lo - tol * n <= target <= hi + tol * n)


def test_team_epa_quantiles_within_rank_error(spark):
    path = folder("sf0.01")
    got = reports.approx_team_epa_quantiles(spark, path).collect()
    plays = spark.read.parquet(f"{path}/plays.parquet").select(
        "play_id", "posteam", "season", "rush_attempt", "pass_attempt", "epa").distinct()
    plays = plays.filter(F.col("posteam").isNotNull() & ((F.col("rush_attempt") == 1) | (F.col("pass_attempt") == 1))
                         & F.col("epa").isNotNull() & ~F.isnan("epa")).toPandas()
    groups = {k: g["epa"].to_numpy() for k, g in plays.groupby(["posteam", "season"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.posteam, r.season)]
        assert r.n == len(vals)
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert _rank_ok(vals, q, p), (r.posteam, r.season, p)


def test_distinct_games_estimate_exact_for_small_counts(spark):
    path = folder("sf0.01")
    got = {r.posteam: r.games_estimate for r in reports.approx_distinct_games_per_team(spark, path).collect()}
    exact = {r.posteam: r.n for r in spark.read.parquet(f"{path}/plays.parquet")
             .filter(F.col("posteam").isNotNull()).groupBy("posteam")
             .agg(F.count_distinct("game_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for team, n in exact.items():
        if n <= 1000:
            assert got[team] == n
        else:
            assert abs(got[team] - n) <= 0.1 * n


def test_target_quartiles_within_rank_error(spark):
    path = folder("sf0.01")
    f = forecast.feature_table(Tables(spark, path))
    got = {r.column: r for r in forecast.approx_target_quartiles(spark, path).collect()}
    for c in forecast.TARGETS:
        vals = [r[0] for r in f.select(F.col(c).cast("double")).collect() if r[0] is not None]
        assert got[c]["count"] == len(vals)
        for p, q in ((0.25, got[c].q25), (0.5, got[c].q50), (0.75, got[c].q75)):
            assert _rank_ok(vals, q, p), (c, p)
