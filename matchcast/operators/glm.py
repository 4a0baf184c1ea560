"""Linear and logistic regression from distributed sufficient statistics.

Rows hold their numeric values in `features`, and may hold the places of
indicators that are 1 in `hot` (-1 for none), counted from the last numeric one
on. Each pass over the data is one Spark job: every task turns its partition
into partial sums per model with NumPy, and Spark adds them up. Many models (the
cross-validation folds and the final fit, or one model per backtest period)
share each pass.

Up to DENSE features, one pass sums whole Hessians or cross-products (at most
2 MB for each model), and a small dense solve gives the next iterate. Beyond, as
with thousands of teams, `matchcast.operators.sparse_fits` solves the same
problems from products of the Hessian with vectors.

Rows name the models they train in an array<int> `membership` column, so
fold and period schemes are plain column expressions. Features are centred
on their overall mean before any products are formed, which keeps the
matrices well conditioned; coefficients are mapped back at the end.

- Logistic: minimises the summed log-loss plus half the squared norm of the
  coefficients (intercept free) by damped Newton steps; the optimum is
  unique and is reached to machine precision in a handful of passes.
- Least squares: ordinary least squares with intercept; where coefficients
  are not unique (exactly collinear features) the minimum-norm solution.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.operators import sparse_fits

# Task-side functions travel with the job, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATS_SCHEMA = T.StructType([T.StructField("_models", T.ArrayType(T.IntegerType())),
                              T.StructField("_stats", T.ArrayType(T.DoubleType()))])


#: Most features, numeric and indicators, for which whole matrices are summed.
DENSE = 512
#: Newton steps below this, relative to the coefficients, end a fit once they no longer shrink.
SMALL_STEP = 1e-6


@dataclass
class Fit:
    coef: np.ndarray
    intercept: float
    n: int
    iterations: int = 1


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _feature_mean(data: DataFrame, p: int) -> np.ndarray:
    """Mean of the numeric features (one pass), zeros without rows and for indicators."""
    s = Summarizer.metrics("mean", "count").summary(array_to_vector("features")).alias("s")
    row = data.select(s).first()
    mean = np.zeros(p)
    if row is not None and row["s"] is not None and row["s"]["count"]:
        found = row["s"]["mean"].toArray()
        mean[:len(found)] = found
    return mean


def _batches(it: Iterator[pd.DataFrame], p: int, shift: np.ndarray):
    for pdf in it:
        if len(pdf) == 0:
            continue
        x = np.vstack(pdf["features"].to_numpy())
        if x.shape[1] < p:
            hot = np.vstack(pdf["hot"].to_numpy())
            rows, groups = np.nonzero(hot >= 0)
            wide = np.zeros((len(x), p))
            wide[:, :x.shape[1]] = x
            wide[rows, x.shape[1] + hot[rows, groups]] = 1
            x = wide
        y = pdf["label"].to_numpy(dtype=float)
        members = pdf["membership"].to_numpy()
        yield x - shift, y, members


def _columns(data: DataFrame) -> list[str]:
    """What a fit reads."""
    return [c for c in ("features", "hot", "label", "membership") if c in data.columns]


def _model_masks(members, ids) -> dict[int, np.ndarray]:
    """Row masks per model id from the rows' membership arrays (vectorised:
    the arrays are flattened once and scattered per model)."""
    n = len(members)
    lens = np.fromiter((len(r) for r in members), np.int64, n)
    flat = np.concatenate([np.asarray(r, dtype=np.int64) for r in members]) if lens.sum() else \
        np.empty(0, np.int64)
    rows = np.repeat(np.arange(n), lens)
    out = {}
    for m in ids:
        mask = np.zeros(n, bool)
        mask[rows[flat == m]] = True
        out[m] = mask
    return out


def _sum_partials(data: DataFrame, fn) -> dict[int, np.ndarray]:
    """Sum what `fn` finds per set of models, and add each sum to its models."""
    partial = data.select(*_columns(data)).mapInPandas(fn, _STATS_SCHEMA)
    agg = partial.groupBy("_models").agg(Summarizer.sum(array_to_vector("_stats")).alias("s"))
    sums: dict[int, np.ndarray] = {}
    for row in agg.collect():
        s = row["s"].toArray()
        for m in row["_models"]:
            sums[m] = sums[m] + s if m in sums else s
    return sums


def _partials(acc: dict[tuple[int, ...], np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"_models": [list(m) for m in acc], "_stats": [v.tolist() for v in acc.values()]})


#: Models that share the rows of another one but leave out some features: its id, and their places.
Reduced = dict[int, tuple[int, np.ndarray]]


def fit_least_squares(data: DataFrame, p: int, membership: Column, reduced: Reduced | None = None) -> dict[int, Fit]:
    """Fit one least-squares model per id in `membership` (array<int>: the
    models a row trains). `data` carries `features`, `label` and perhaps `hot`,
    none NULL; p counts the numeric features and all indicators.

    Rows that train the same models are multiplied once for all of them: with
    ten folds and a model of all rows, each row counts once instead of ten times.
    `reduced` models are solved from the same sums, without another pass.
    """
    data = data.withColumn("membership", membership)
    if p > DENSE:
        return sparse_fits.fit(data.select(*_columns(data)), p, logistic=False, reduced=reduced)
    shift = _feature_mean(data, p)

    def stats(it):
        acc: dict[tuple[int, ...], np.ndarray] = {}
        for x, y, members in _batches(it, p, shift):
            alike: dict[tuple[int, ...], list[int]] = {}
            for i, models in enumerate(members):
                alike.setdefault(tuple(int(m) for m in models), []).append(i)
            alike.pop((), None)
            for models, rows in alike.items():
                xm, ym = x[rows], y[rows]
                s = np.concatenate([xm.sum(0), [ym.sum()], (xm.T @ xm).ravel(), xm.T @ ym,
                                    [ym @ ym, float(len(rows))]])
                acc[models] = acc[models] + s if models in acc else s
        if acc:
            yield _partials(acc)

    fits = {}
    for m, s in _sum_partials(data, stats).items():
        sx, sy = s[:p], s[p]
        sxx = s[p + 1:p + 1 + p * p].reshape(p, p)
        sxy = s[p + 1 + p * p:p + 1 + p * p + p]
        n = s[-1]
        xbar, ybar = sx / n, sy / n
        cxx = sxx - n * np.outer(xbar, xbar)
        cxy = sxy - n * xbar * ybar
        for model, out in [(m, []), *((d, o) for d, (rows_of, o) in (reduced or {}).items() if rows_of == m)]:
            kept = np.setdiff1d(np.arange(p), out)
            beta = np.zeros(p)
            beta[kept] = _min_norm_solve(cxx[np.ix_(kept, kept)], cxy[kept])
            fits[model] = Fit(beta, float(ybar - (xbar + shift) @ beta), int(round(n)))
    return fits


def _min_norm_solve(a: np.ndarray, b: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of the symmetric system a x = b.

    Solved on the unit-diagonal scaling of `a` (for conditioning); the null
    space found there is mapped back so the returned x has minimum norm in
    the original coordinates."""
    d = np.sqrt(np.clip(np.diag(a), 0, None))
    live = d > 0
    x = np.zeros_like(b)
    if not live.any():
        return x
    a_s = a[np.ix_(live, live)] / np.outer(d[live], d[live])
    b_s = b[live] / d[live]
    vals, vecs = np.linalg.eigh(a_s)
    keep = vals > tol * vals.max()
    z = vecs[:, keep] @ ((vecs[:, keep].T @ b_s) / vals[keep])
    x_live = z / d[live]
    null = vecs[:, ~keep] / d[live][:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        x_live = x_live - q @ (q.T @ x_live)
    x[live] = x_live
    return x


def fit_logistic(data: DataFrame, p: int, membership: Column, reduced: Reduced | None = None, max_iter: int = 100,
                 tol: float = 1e-12) -> dict[int, Fit]:
    """Fit one L2-penalised logistic model per id in `membership`.

    Objective per model: sum of log-losses over its rows plus half the
    squared norm of the coefficients; the intercept is not penalised.
    Labels are 0/1. All models advance together, one pass per Newton step,
    `reduced` ones too.
    """
    data = data.withColumn("membership", membership)
    if p > DENSE:
        return sparse_fits.fit(data.select(*_columns(data)), p, logistic=True, reduced=reduced)
    shift = _feature_mean(data, p)
    data = data.select(*_columns(data)).persist()
    rows_of = {m: own for m, (own, _) in (reduced or {}).items()}
    try:
        state: dict[int, dict] = {}
        first = True
        for _ in range(max_iter):
            live = {m: st["w"].copy() for m, st in state.items() if not st["done"]}
            if not first and not live:
                break

            def stats(it, live=live, first=first):
                acc: dict[tuple[int, ...], np.ndarray] = {}
                for x, y, members in _batches(it, p, shift):
                    xi = np.hstack([x, np.ones((len(x), 1))])
                    ids = sorted(set(np.concatenate([np.asarray(r, dtype=np.int64)
                                                     for r in members]).tolist()))
                    masks = _model_masks(members, ids)
                    for m in masks if first else live:
                        mask = masks.get(rows_of.get(m, m))
                        if mask is None:
                            continue
                        w = live.get(m, np.zeros(p + 1))
                        xm, ym = xi[mask], y[mask]
                        z = xm @ w
                        prob = 1.0 / (1.0 + np.exp(-z))
                        s = prob * (1.0 - prob)
                        loss = np.logaddexp(0.0, z) - ym * z
                        vec = np.concatenate([xm.T @ (prob - ym), ((xm * s[:, None]).T @ xm).ravel(),
                                              [loss.sum(), float(mask.sum())]])
                        acc[(m,)] = acc[(m,)] + vec if (m,) in acc else vec
                if acc:
                    yield _partials(acc)

            sums = _sum_partials(data, stats)
            if first:  # from zero, reduced models start like those whose rows they share
                sums |= {m: sums[own] for m, own in rows_of.items() if own in sums}
                state = {m: {"w": np.zeros(p + 1), "acc": None, "t": 1.0, "done": False, "iters": 0,
                             "out": (reduced or {}).get(m, (m, None))[1]} for m in sums}
                first = False
            for m, s in sums.items():
                if m in state and not state[m]["done"]:
                    _newton_update(state[m], s, p, tol)
        late = [m for m, st in state.items() if not st["done"]]
        if late:
            raise RuntimeError(f"logistic models {late} did not converge in {max_iter} steps")
        fits = {}
        for m, st in state.items():
            w = st["w"] if st["acc"] is None else st["acc"]["w"]
            coef = w[:p]
            fits[m] = Fit(coef, float(w[p] - shift @ coef), int(round(st["n"])), st["iters"])
        return fits
    finally:
        data.unpersist()


def _newton_update(st: dict, s: np.ndarray, p: int, tol: float) -> None:
    """Accept or shorten the evaluated point, then take the next Newton step."""
    q = p + 1
    g = s[:q].copy()
    h = s[q:q + q * q].reshape(q, q).copy()
    loss, n = s[-2], s[-1]
    st["n"] = n
    st["iters"] += 1
    w = st["w"]
    coef = w[:p]
    obj = loss + 0.5 * coef @ coef
    acc = st["acc"]
    if acc is not None and obj > acc["obj"] + 1e-12 * max(1.0, abs(acc["obj"])):
        st["t"] /= 2.0
        if st["t"] < 1e-10 or acc["size"] < SMALL_STEP:
            st["done"] = True
            st["w"] = acc["w"]
            return
        st["w"] = acc["w"] - st["t"] * acc["step"]
        return
    g[:p] += coef
    h[:p, :p] += np.eye(p)
    if (out := st["out"]) is not None:  # left-out features keep a coefficient of zero
        g[out], h[out], h[:, out] = 0, 0, 0
        h[out, out] = 1
    d = np.sqrt(np.diag(h))
    step = np.linalg.solve(h / np.outer(d, d), g / d) / d
    size = np.max(np.abs(step)) / (1.0 + np.max(np.abs(w)))
    # With many rows rounding alone keeps steps above any fixed limit: what no longer shrinks is as good as it gets.
    settled = acc is not None and size < SMALL_STEP and size > 0.1 * acc["size"]
    st["acc"] = {"w": w.copy(), "obj": obj, "step": step, "size": size}
    st["t"] = 1.0
    if size <= tol or settled:
        st["done"] = True
        return
    st["w"] = w - step


def _margin(coef: str, levels: str, intercept: str, hot: bool) -> Column:
    """The linear predictor of a row from its model's coefficients."""
    z = _dot(F.col("features"), F.col(coef)) + F.col(intercept)
    if hot:
        z += F.aggregate("hot", F.lit(0.0), lambda total, k: total + F.when(k >= 0, F.get(levels, k)).otherwise(0.0))
    return z


def score(df: DataFrame, fit: Fit, logistic: bool, out: str) -> DataFrame:
    """Add `out`: the model's output for `features` (NULL when NULL)."""
    return score_by_model(df.withColumn("_only", F.lit(0)), {0: fit}, "_only", logistic, out).drop("_only")


def score_by_model(df: DataFrame, fits: dict[int, Fit], model_col: str, logistic: bool,
                   out: str) -> DataFrame:
    """Score each row with the model named in `model_col`, by a join with the
    models' coefficients (one row per model)."""
    hot = "hot" in df.columns
    table = pa.table({
        "_m": pa.array(fits, pa.int32()), "_c": pa.array([f.coef.tolist() for f in fits.values()], pa.list_(pa.float64())),
        "_i": pa.array([float(f.intercept) for f in fits.values()], pa.float64())})
    j = df.join(df.sparkSession.createDataFrame(table), df[model_col] == F.col("_m"), "left")
    if hot:
        n = F.size("features")
        j = j.withColumns({"_h": F.when(n >= 0, F.slice("_c", n + 1, F.greatest(F.size("_c") - n, F.lit(0)))),
                           "_c": F.when(n >= 0, F.slice("_c", 1, n))})
    z = _margin("_c", "_h", "_i", hot)
    value = F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) if logistic else z
    return j.withColumn(out, F.when(F.col("features").isNotNull() & F.col("_c").isNotNull(), value)) \
            .drop("_m", "_c", "_h", "_i")
