"""Linear regression from moments: least squares, ridge, descent and lasso.

Spark computes the moments (see :mod:`tablelearn.operators.moments`); the
solvers below work on matrices sized by the feature count.  Fitted models
become Column expressions, so scoring is a projection inside whole-stage
code generation.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.moments import Moments

EIG_RTOL = 1e-12


def pinv_sym(A: np.ndarray, rtol: float = EIG_RTOL) -> np.ndarray:
    """Pseudo-inverse of a symmetric positive semi-definite matrix."""
    if A.size == 0:
        return A.copy()
    vals, vecs = np.linalg.eigh((A + A.T) / 2.0)
    top = max(float(np.max(np.abs(vals))), 0.0)
    keep = vals > top * rtol if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return (vecs * inv) @ vecs.T


def zscore_parts(m: Moments, p: int):
    """Scaling of the first p columns (features) of moments whose last column is the target."""
    sd = m.std()[:p]
    sd = np.where(~np.isfinite(sd) | (sd == 0), 1.0, sd)
    return m.mean[:p], sd


def scaled_normal_equations(m: Moments, p: int, sd: np.ndarray):
    """Z'Z and Z'y for features z-scored with the rows' own means and deviations ``sd``."""
    D = 1.0 / sd
    ZZ = m.C[:p, :p] * np.outer(D, D)
    Zy = m.C[:p, p] * D
    return ZZ, Zy


def ols_scaled(m: Moments, p: int, sd: np.ndarray, ridge: float = 0.0):
    """Slopes on z-scored features and the intercept (mean target), minimum norm when rank-deficient."""
    ZZ, Zy = scaled_normal_equations(m, p, sd)
    if ridge > 0:
        w = np.linalg.solve(ZZ + ridge * np.eye(p), Zy)
    else:
        w = pinv_sym(ZZ) @ Zy
    return float(m.mean[p]), w


def ridge_path(m: Moments, p: int, sd: np.ndarray, lambdas) -> np.ndarray:
    """Ridge slopes for every penalty, one eigendecomposition for all of them; shape (len(lambdas), p)."""
    ZZ, Zy = scaled_normal_equations(m, p, sd)
    vals, vecs = np.linalg.eigh((ZZ + ZZ.T) / 2.0)
    proj = vecs.T @ Zy
    out = np.empty((len(lambdas), p))
    for k, lam in enumerate(lambdas):
        denom = vals + lam
        inv = np.where(np.abs(denom) > 0, 1.0 / np.where(denom == 0, 1.0, denom), 0.0)
        out[k] = vecs @ (inv * proj)
    return out


def gd_from_gram(G: np.ndarray, b: np.ndarray, n: float, rate: float, steps: int, tol: float | None = None,
                 shrink: np.ndarray | None = None, l2: float = 0.0, w0: np.ndarray | None = None):
    """Full-batch descent on half the mean squared error: w -= rate (G w - b + l2 w) / n.

    ``G`` = X'X and ``b`` = X'y include the intercept column first.  With
    ``shrink`` (one threshold per penalty, shape (k,)) each step is followed by
    soft-thresholding the slopes (not the intercept) and ``w`` has shape (k, q).
    ``tol`` stops after the first step whose gradient norm is below it.
    Returns (weights, steps_run).
    """
    q = G.shape[0]
    if shrink is None:
        w = np.zeros(q) if w0 is None else w0.copy()
        with np.errstate(over="ignore", invalid="ignore"):
            for t in range(steps):
                grad = (G @ w - b + l2 * w) / n
                w = w - rate * grad
                if tol is not None and np.linalg.norm(grad) < tol:
                    return w, t + 1
                if not np.all(np.isfinite(w)):
                    return w, t + 1
        return w, steps
    k = len(shrink)
    W = np.zeros((k, q))
    thr = np.asarray(shrink, dtype=float)[:, None]
    for _ in range(steps):
        grad = (W @ G - b[None, :]) / n
        W = W - rate * grad
        s = W[:, 1:]
        W[:, 1:] = np.sign(s) * np.maximum(np.abs(s) - thr, 0.0)
    return W, steps


def uncentred_gram(m: Moments, p: int):
    """X'X and X'y with a leading column of ones, from moments of (x_1..x_p, y)."""
    n = m.n
    mean = m.mean
    raw = m.C + n * np.outer(mean, mean)
    q = p + 1
    G = np.empty((q, q))
    G[0, 0] = n
    G[0, 1:] = G[1:, 0] = n * mean[:p]
    G[1:, 1:] = raw[:p, :p]
    b = np.empty(q)
    b[0] = n * mean[p]
    b[1:] = raw[:p, p]
    return G, b


def min_norm_with_intercept(m: Moments, p: int) -> np.ndarray:
    """Least squares with an intercept column, minimum norm over all q = p + 1 weights."""
    G, b = uncentred_gram(m, p)
    return pinv_sym(G) @ b


def regression_errors(df: DataFrame, label: str, predictions: dict, by=None) -> DataFrame:
    """n, mse, rmse and mae per group for each named prediction expression, in long form (``model``)."""
    by = list(by or [])
    exprs = [F.count(F.lit(1)).alias("n")]
    names = list(predictions)
    for i, name in enumerate(names):
        r = predictions[name] - F.col(label)
        exprs += [F.avg(r * r).alias(f"_mse_{i}"), F.avg(F.abs(r)).alias(f"_mae_{i}")]
    agg = df.groupBy(*by).agg(*exprs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"_mse_{i}").alias("mse"), F.col(f"_mae_{i}").alias("mae"))
        for i, name in enumerate(names)
    ])).alias("_e")
    return (agg.select(*by, "n", stacked)
            .select(*by, F.col("_e.model").alias("model"), F.col("n").cast("long").alias("n"),
                    F.col("_e.mse").alias("mse"), F.sqrt(F.col("_e.mse")).alias("rmse"), F.col("_e.mae").alias("mae")))


def log_grid(lo: float, hi: float, k: int) -> list[float]:
    """k log-spaced values from lo to hi inclusive."""
    return [float(x) for x in np.logspace(np.log10(lo), np.log10(hi), k)]


def linear_grid(lo: float, hi: float, k: int) -> list[float]:
    """k evenly spaced values from lo to hi inclusive."""
    return [float(x) for x in np.linspace(lo, hi, k)]
