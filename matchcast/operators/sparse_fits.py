"""Regression with thousands of indicator features, from Hessian-times-vector passes.

Solves the problems of `matchcast.operators.glm` where a p x p matrix would be
too large. Every pass over the rows multiplies the Hessian of each model with
one vector, so only vectors of length p reach the driver. Conjugate gradients
need few such passes, as the numeric features are first turned into
uncorrelated ones of equal size; their own covariance is small, whatever the
number of indicators.

- Least squares: conjugate gradients from zero. Collinear numeric features
  share their effect with the smallest squares (minimum norm), and indicators
  that no row of a model has stay zero.
- Logistic: Newton steps, each solved by conjugate gradients as exactly as the
  slope left asks for. Half the squared norm of the coefficients is added to the
  log-loss, without the intercept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Passes for one linear solve, and Newton steps, at most.
PASSES, STEPS = 500, 60
#: Residuals that count as zero, relative to the first.
EXACT = 1e-11
#: Of the numeric features' variances, those below this share of the largest are rounding.
NO_VARIANCE = 1e-13


def _packed(data: DataFrame) -> DataFrame:
    """The rows as a few large blocks of bytes, which passes read without converting every row."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                own = frame["membership"].to_numpy()
                parts = {"x": np.vstack(frame["features"].to_numpy()).astype(float),
                         "hot": np.vstack(frame["hot"].to_numpy()).astype(np.int32), "y": frame["label"].to_numpy(float),
                         "sizes": np.array([len(models) for models in own], np.int32),
                         "models": np.concatenate(own).astype(np.int32)}
                yield pd.DataFrame({name: [part.tobytes()] for name, part in parts.items()})

    return (data.repartition(data.sparkSession.sparkContext.defaultParallelism)
            .mapInPandas(pack, "x binary, hot binary, y binary, sizes binary, models binary"))


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each block: numeric features, places of indicators, labels, and the rows and ids of memberships."""
    for frame in frames:
        for block in frame.itertuples(index=False):
            y = np.frombuffer(block.y)
            rows = np.repeat(np.arange(len(y)), np.frombuffer(block.sizes, np.int32))
            yield (np.frombuffer(block.x).reshape(len(y), -1), np.frombuffer(block.hot, np.int32).reshape(len(y), -1), y,
                   rows, np.frombuffer(block.models, np.int32))


def _summed(data: DataFrame, sums: Callable[[Iterator[pd.DataFrame]], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Add up what `sums` finds in each partition, by model."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sums(frames)
        if found:  # partitions without rows add nothing; Spark cannot convert their empty lists
            yield pd.DataFrame({"model": list(found), "found": list(found.values())})

    rows = (data.mapInPandas(run, "model int, found array<double>").groupBy("model")
            .agg(Summarizer.sum(array_to_vector("found")).alias("s")))
    return {row["model"]: row["s"].toArray() for row in rows.collect()}


def _sizes(data: DataFrame) -> dict[int, int]:
    """The number of rows of each model."""
    def sums(frames):
        total: dict[int, np.ndarray] = {}
        for *_, models in _blocks(frames):
            for model, n in zip(*np.unique(models, return_counts=True)):
                total[int(model)] = total.get(int(model), 0) + np.array([float(n)])
        return total

    return {model: int(n[0]) for model, n in sorted(_summed(data, sums).items())}


def _moments(data: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the covariance of the numeric features."""
    first = pd.DataFrame([data.first().asDict()])
    start = next(_blocks(iter([first])))[0][0]  # products of values near the mean keep their digits

    def sums(frames):
        total = 0
        for x, *_ in _blocks(frames):
            x = np.column_stack((x - start, np.ones(len(x))))
            total = total + x.T @ x
        return {0: total.ravel()} if np.ndim(total) else {}

    moments = _summed(data, sums)[0].reshape(len(start) + 1, -1)
    mean = moments[-1, :-1] / moments[-1, -1]
    return start + mean, moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)


def _basis(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix that makes features uncorrelated and of variance one, and the way back."""
    values, vectors = np.linalg.eigh(covariance)
    live = values > NO_VARIANCE * values.max(initial=1e-300)
    return vectors[:, live] / np.sqrt(values[live]), (vectors[:, live] * np.sqrt(values[live])).T


class Problem:
    """The rows of many models, whose coefficients are the columns of one matrix.

    Coefficients belong to the uncorrelated features, then the indicators, then
    the intercept. Models that leave out features (`reduced`: the model whose
    rows they share, and the places) keep to the coefficients that the other
    features can give, so all models share each pass.
    """

    def __init__(self, data: DataFrame, p: int, logistic: bool, reduced: dict[int, tuple[int, np.ndarray]]):
        self.data, self.logistic = data, logistic
        self.sizes = _sizes(data)
        self.own = {m: m for m in self.sizes} | {m: rows_of for m, (rows_of, _) in reduced.items() if rows_of in self.sizes}
        self.mean, covariance = _moments(data)
        self.basis, back = _basis(covariance)
        self.levels = p - len(self.mean)
        self.shape = (self.basis.shape[1] + self.levels + 1, len(self.own))
        #: By model: what turns coefficients into those of the original features; for reduced ones
        #: also the projection on what they may use, and the indicators they leave out.
        self.original, self.allowed = [], {}
        known: dict[bytes, tuple[np.ndarray, ...]] = {}
        for k, model in enumerate(self.own):
            if model in self.sizes:
                self.original.append(self.basis)
                continue
            out = np.asarray(reduced[model][1], int)
            if out.tobytes() not in known:
                kept = np.setdiff1d(np.arange(len(self.mean)), out)
                some = _basis(covariance[np.ix_(kept, kept)])[0]
                ways, scale = np.linalg.qr(back[:, kept] @ some)
                original = np.zeros_like(self.basis)
                original[kept] = np.linalg.solve(scale.T, some.T).T @ ways.T
                known[out.tobytes()] = original, ways @ ways.T, out[out >= len(self.mean)] - len(self.mean)
            original, *self.allowed[k] = known[out.tobytes()]
            self.original.append(original)
        # About the Hessian's diagonal: rows, for indicators those that have them.
        self.scale = self._sums(lambda y, z: (np.ones_like(z), np.zeros_like(z)), np.zeros(self.shape))[0]
        self.scale[:self.basis.shape[1]] = self.scale[-1]
        self.scale = np.maximum(self.scale, 1)

    def _sums(self, terms, *matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One pass. `terms` turns labels and the rows' products with `matrices`
        into what each row adds, times its features, and a number for each row."""
        mean, basis, levels, ids = self.mean, self.basis, self.levels, np.array(list(self.sizes))
        numeric, own = basis.shape[1], np.searchsorted(ids, list(self.own.values()))
        sent = self.data.sparkSession.sparkContext.broadcast(matrices)

        def sums(frames):
            total, more = np.zeros((numeric + levels + 1, len(own))), np.zeros(len(own))
            for x, hot, y, rows, models in _blocks(frames):
                x = (x - mean) @ basis
                hot = np.where(hot < 0, levels, hot)  # one place beyond the last collects those without
                member = np.zeros((len(y), len(ids)))
                member[rows, np.searchsorted(ids, models)] = 1
                member = member[:, own]
                products = []
                for matrix in sent.value:
                    product = x @ matrix[:numeric] + matrix[-1]
                    indicators = np.vstack((matrix[numeric:-1], np.zeros(len(own))))
                    for places in hot.T:
                        product += indicators[places]
                    products.append(product)
                adds, extra = terms(y[:, None], *products)
                adds, more = adds * member, more + (extra * member).sum(axis=0)
                total[:numeric] += x.T @ adds
                total[-1] += adds.sum(axis=0)
                for k, column in enumerate(np.ascontiguousarray(adds.T)):
                    for places in hot.T:
                        total[numeric:-1, k] += np.bincount(places, column, levels + 1)[:-1]
            return {k: np.append(total[:, k], more[k]) for k in range(len(own))}

        found = _summed(self.data, sums)
        sent.unpersist()
        table = np.stack([found[k] for k in range(len(own))], axis=1)
        return table[:-1], table[-1]

    def _kept(self, slope: np.ndarray) -> np.ndarray:
        """The part of a slope along which each model may move."""
        numeric = self.basis.shape[1]
        for k, (projection, out) in self.allowed.items():
            slope[:numeric, k] = projection @ slope[:numeric, k]
            slope[numeric + out, k] = 0
        return slope

    def penalty(self, w: np.ndarray) -> np.ndarray:
        """The slope of half the squared norm of the original coefficients."""
        if not self.logistic:
            return np.zeros_like(w)
        numeric = self.basis.shape[1]
        slope = w.copy()
        slope[-1] = 0
        for k, original in enumerate(self.original):
            slope[:numeric, k] = original.T @ (original @ w[:numeric, k])
        return slope

    def slope(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and value of every model's objective."""
        logistic = self.logistic

        def terms(y, z):
            if logistic:
                return 1 / (1 + np.exp(-z)) - y, np.logaddexp(0, z) - y * z
            return z - y, (z - y) ** 2 / 2

        slope, loss = self._sums(terms, w)
        return self._kept(slope) + self.penalty(w), loss + (w * self.penalty(w)).sum(axis=0) / 2

    def curvature(self, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The Hessians at `w`, times `v`."""
        logistic = self.logistic

        def terms(y, z, product):
            share = 1 / (1 + np.exp(-z))
            return (share * (1 - share) if logistic else 1) * product, np.zeros_like(product)

        return self._kept(self._sums(terms, w, v)[0]) + self.penalty(v)

    def solve(self, w: np.ndarray, target: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """What the Hessians at `w` turn into `target`, by conjugate gradients
        from zero, until each residual is below its share `exact` of the first."""
        found, left = np.zeros_like(target), target.copy()
        way = left / self.scale
        size = (left * way).sum(axis=0)
        enough = size * exact ** 2
        for _ in range(PASSES):
            open_ones = size > enough
            if not open_ones.any():
                return found
            product = self.curvature(w, way)
            along = (way * product).sum(axis=0)
            step = np.where(open_ones & (along > 0), size / np.where(along > 0, along, 1), 0)
            found, left = found + step * way, left - step * product
            nearer = left / self.scale
            now = (left * nearer).sum(axis=0)
            way = nearer + np.where(open_ones, now / np.where(size > 0, size, 1), 0) * way
            size = np.where(open_ones & (along > 0), now, 0)
        raise RuntimeError(f"no solution in {PASSES} passes")

    def minimum(self) -> np.ndarray:
        w = np.zeros(self.shape)
        slope, value = self.slope(w)
        if not self.logistic:
            return self.solve(w, -slope, np.full(self.shape[1], EXACT))
        first = np.sqrt((slope ** 2).sum(axis=0))
        done = first == 0
        for _ in range(STEPS):
            left = np.sqrt((slope ** 2).sum(axis=0)) / np.where(first > 0, first, 1)
            if done.all():
                return w
            step = self.solve(w, -slope * ~done, np.clip(left, 1e-6, 0.1))
            length = np.where(done, 0.0, 1.0)
            while True:  # shorter steps for models whose objective would grow
                tried = w + length * step
                new_slope, new_value = self.slope(tried)
                worse = (new_value > value + 1e-12 * np.abs(value)) & (length > 0)
                if not worse.any():
                    break
                length = np.where(worse, np.where(length < 1e-6, 0, length / 2), length)
            now = np.sqrt((new_slope ** 2).sum(axis=0)) / np.where(first > 0, first, 1)
            done |= (now < EXACT) | (length == 0) | ((now < 1e-8) & (now > 0.1 * left))
            w, slope, value = tried, new_slope, new_value
        raise RuntimeError(f"logistic models did not converge in {STEPS} steps")


def fit(data: DataFrame, p: int, logistic: bool, reduced: dict[int, tuple[int, np.ndarray]] | None = None) -> dict:
    """One fit for each model in `membership` and each `reduced` one, as `matchcast.operators.glm` returns them."""
    from matchcast.operators.glm import Fit

    if "hot" not in data.columns:
        data = data.withColumn("hot", F.array(F.lit(-1)))
    data = _packed(data.where(F.size("membership") > 0)).persist()
    try:
        if data.isEmpty():
            return {}
        problem = Problem(data, p, logistic, reduced or {})
        w = problem.minimum()
        numeric, fits = problem.basis.shape[1], {}
        for k, (model, rows_of) in enumerate(problem.own.items()):
            own = problem.original[k] @ w[:numeric, k]
            fits[model] = Fit(np.concatenate((own, w[numeric:-1, k])), float(w[-1, k] - problem.mean @ own), problem.sizes[rows_of])
        return fits
    finally:
        data.unpersist()
