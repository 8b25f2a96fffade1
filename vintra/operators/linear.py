"""Least squares, ridge, lasso and elastic net from distributed moments.

Every linear model here is quadratic in the data, so it is fully described by
the row count, the means and the population covariance matrix of the
features and the label.  :func:`moments` gets those from a cheap means pass
and one aggregation of centred sums of products (partial aggregation inside
whole-stage code generation, optionally grouped, e.g. by fold); only that
(p+1)x(p+1) summary reaches the Spark driver.  Grouped moments merge exactly
(Chan et al.'s pairwise update), so k-fold cross-validation of any number of
models reads the data once more, not once per fit: the training moments of
fold f are the merge of all other folds, and the fold's squared error follows
from its own moments.

This is the same sufficient-statistics approach MLlib's ``LinearRegression``
takes with ``solver="normal"``; solving the tiny penalized system ourselves
lets the lasso reach its exact optimum (exact zeros, active-set polish) and
lets ridge use an unnormalized penalty.

Objectives (n rows, intercept b never penalized, w the slopes):

* ``ols``          SSE
* ``ridge``        SSE + alpha * sum w^2
* ``lasso``        SSE / (2n) + alpha * sum |w|
* ``elastic_net``  SSE / (2n) + lam * sum_j [m * s_j * |w_j| + (1 - m) * s_j^2 * w_j^2 / (2 s_y)]
                   with s_j, s_y population standard deviations - the objective
                   MLlib minimizes for standardized features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintra.sources.tables import LABEL, MEASUREMENTS


@dataclass(frozen=True)
class Moments:
    """Count, means and co-moment matrix (n times the population covariance).

    The last entry is the label; the others are features.
    """

    n: float
    mean: np.ndarray
    comoment: np.ndarray

    @property
    def cov(self) -> np.ndarray:
        return self.comoment / self.n

    def __add__(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        comoment = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, comoment)


def moments(df: DataFrame, features=MEASUREMENTS, label: str = LABEL,
            by: str | None = None) -> dict:
    """Moments of ``features + [label]``, per value of ``by`` (or under key None).

    Two aggregations, both inside whole-stage code generation: the overall
    means, then count, sums and sums of products of the values centred on
    those means (per group).  Centring keeps the products small, so the
    co-moments do not suffer the cancellation of raw sums of squares (a
    measurement like density has a mean about 300 standard deviations away
    from zero).
    """
    cols = [*features, label]
    p = len(cols)
    values = [F.col(c).cast("double").alias(c) for c in cols]
    # both passes read the same projected rows; keep them for the second one
    data = df.select(*values, *([by] if by else [])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centre = data.agg(*[F.avg(c) for c in cols]).first()
        c = np.array([0.0 if x is None else float(x) for x in centre])
        d = [F.col(name) - F.lit(float(ci)) for name, ci in zip(cols, c)]
        aggs = [F.count(F.lit(1)).alias("_n")]
        aggs += [F.sum(d[i]).alias(f"_s{i}") for i in range(p)]
        aggs += [F.sum(d[i] * d[j]).alias(f"_p{i}_{j}") for i in range(p) for j in range(i, p)]
        rows = (data.groupBy(by).agg(*aggs) if by else data.agg(*aggs)).collect()
    finally:
        data.unpersist()
    out = {}
    for row in rows:
        n = float(row["_n"])
        if n == 0:
            continue
        s = np.array([row[f"_s{i}"] for i in range(p)], dtype=float)
        prod = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                prod[i, j] = prod[j, i] = row[f"_p{i}_{j}"]
        shift = s / n
        out[row[by] if by else None] = Moments(n, c + shift, prod - np.outer(s, shift))
    return out


def merged(parts) -> Moments:
    return reduce(lambda a, b: a + b, parts)


@dataclass(frozen=True)
class Penalty:
    """Which linear model to fit; see the module docstring for the objectives."""

    kind: str = "ols"
    alpha: float = 0.0
    l1_ratio: float = 0.0

    @staticmethod
    def ols() -> "Penalty":
        return Penalty("ols")

    @staticmethod
    def ridge(alpha: float = 1.0) -> "Penalty":
        return Penalty("ridge", alpha)

    @staticmethod
    def lasso(alpha: float = 1.0) -> "Penalty":
        return Penalty("lasso", alpha)

    @staticmethod
    def elastic_net(reg: float = 0.03, l1_ratio: float = 0.8) -> "Penalty":
        return Penalty("elastic_net", reg, l1_ratio)

    def terms(self, m: Moments) -> tuple[np.ndarray, np.ndarray]:
        """Per-slope L1 and L2 weights for 1/2 w'Sw - c'w + sum l1|w| + 1/2 sum l2 w^2."""
        p = len(m.mean) - 1
        zero = np.zeros(p)
        if self.kind == "ols":
            return zero, zero
        if self.kind == "ridge":
            return zero, np.full(p, self.alpha / m.n)
        if self.kind == "lasso":
            return np.full(p, self.alpha), zero
        if self.kind == "elastic_net":
            var = np.clip(np.diag(m.cov), 0.0, None)
            sd_x, sd_y = np.sqrt(var[:p]), np.sqrt(var[p])
            if sd_y == 0:
                return zero, np.full(p, np.inf)
            lam, mix = self.alpha, self.l1_ratio
            return lam * mix * sd_x, lam * (1 - mix) * var[:p] / sd_y
        raise ValueError(f"unknown penalty {self.kind!r}")


@dataclass(frozen=True)
class LinearFit:
    """Intercept and slopes of a fitted linear model."""

    features: tuple
    intercept: float
    coefficients: tuple

    def prediction(self) -> Column:
        """Prediction as a plain Column expression (runs in generated code, no UDF)."""
        terms = [F.lit(float(w)) * F.col(f).cast("double")
                 for f, w in zip(self.features, self.coefficients)]
        return reduce(lambda a, b: a + b, terms, F.lit(float(self.intercept)))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (f, float(w)) for f, w in zip(self.features, self.coefficients)]

    def table(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("term", T.StringType(), False),
                               T.StructField("estimate", T.DoubleType(), False)])
        return spark.createDataFrame(self.terms(), schema)


def _soft(z: float, t: float) -> float:
    return np.sign(z) * max(abs(z) - t, 0.0)


def _coordinate_descent(A, c, l1, w, tol, max_sweeps):
    d = np.diag(A)
    r = c - A @ w
    scale = np.sqrt(d)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(c)):
            old = w[j]
            new = _soft(r[j] + d[j] * old, l1[j]) / d[j]
            if new != old:
                r -= A[:, j] * (new - old)
                w[j] = new
                biggest = max(biggest, abs(new - old) * scale[j])
        if biggest <= tol:
            break
    return w


def _active_set_polish(A, c, l1, w):
    """Solve the optimality conditions exactly on the support found by descent.

    Returns the polished slopes, or None when the support or signs were wrong.
    """
    active = w != 0
    s = np.sign(w)
    out = np.zeros_like(w)
    if active.any():
        idx = np.flatnonzero(active)
        try:
            sol = np.linalg.solve(A[np.ix_(idx, idx)], c[idx] - l1[idx] * s[idx])
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol) != s[idx]):
            return None
        out[idx] = sol
    grad = c - A @ out
    slack = np.abs(grad[~active]) - l1[~active]
    if np.any(slack > 1e-9 * np.maximum(l1[~active], 1e-300)):
        return None
    return out


def solve_penalized(S: np.ndarray, c: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                    sd_y: float = 1.0) -> np.ndarray:
    """Minimize 1/2 w'Sw - c'w + sum l1_j |w_j| + 1/2 sum l2_j w_j^2.

    Features with zero variance (or an infinite L2 weight) get slope 0.
    """
    p = len(c)
    w_all = np.zeros(p)
    keep = np.flatnonzero((np.diag(S) > 0) & np.isfinite(l2))
    if keep.size == 0:
        return w_all
    A = S[np.ix_(keep, keep)] + np.diag(l2[keep])
    b, t = c[keep], l1[keep]
    if not np.any(t > 0):
        try:
            w = np.linalg.solve(A, b)
        except np.linalg.LinAlgError:
            w = np.linalg.lstsq(A, b, rcond=None)[0]
    else:
        w = np.zeros(keep.size)
        tol = 1e-12 * max(sd_y, 1e-300)
        for _ in range(20):
            w = _coordinate_descent(A, b, t, w, tol, 5000)
            polished = _active_set_polish(A, b, t, w)
            if polished is not None:
                w = polished
                break
            tol /= 100
    w_all[keep] = w
    return w_all


def fit_from_moments(m: Moments, penalty: Penalty, features=MEASUREMENTS) -> LinearFit:
    p = len(features)
    cov = m.cov
    l1, l2 = penalty.terms(m)
    sd_y = float(np.sqrt(max(cov[p, p], 0.0)))
    w = solve_penalized(cov[:p, :p], cov[:p, p], l1, l2, sd_y)
    b = m.mean[p] - w @ m.mean[:p]
    return LinearFit(tuple(features), float(b), tuple(float(x) for x in w))


def fit_linear(df: DataFrame, penalty: Penalty, features=MEASUREMENTS,
               label: str = LABEL) -> LinearFit:
    """Fit one linear model over all rows of ``df`` (one aggregation pass)."""
    m = moments(df, features, label)[None]
    return fit_from_moments(m, penalty, features)


@dataclass(frozen=True)
class Score:
    n: float
    sse: float
    sst: float

    @property
    def mse(self) -> float:
        return self.sse / self.n

    @property
    def r2(self) -> float | None:
        return None if self.sst <= 0 else 1.0 - self.sse / self.sst


def score_from_moments(fit: LinearFit, m: Moments) -> Score:
    """Squared error of ``fit`` on the rows summarized by ``m``, without another pass.

    With residual e = y - b - w'x, SSE = n * (var(e) + mean(e)^2) where
    var(e) = var(y) - 2 w'cov(x, y) + w' cov(x) w.
    """
    p = len(fit.coefficients)
    w = np.array(fit.coefficients)
    cov = m.cov
    mean_e = m.mean[p] - fit.intercept - w @ m.mean[:p]
    var_e = cov[p, p] - 2 * w @ cov[:p, p] + w @ cov[:p, :p] @ w
    sse = m.n * (max(var_e, 0.0) + mean_e ** 2)
    return Score(m.n, float(sse), float(m.n * cov[p, p]))
