"""Penalised multinomial logistic (softmax) regression by full-batch descent, many models at once.

Weights start at zero and every epoch takes one step of fixed rate on

    (1/n) sum_i w_i CE(softmax(x_i W + b), y_i) + (lambda / 2n) ||W||^2

with row weights ``w_i`` (1 by default), the divisor n the row count, and no
penalty on ``b``.  The result is the weights after exactly ``epochs`` steps,
which may be well short of the minimum.

Reading the data once per epoch would take thousands of Spark passes, so a
pass serves a whole stretch of epochs.  At the start of a stretch one pass
gives the exact gradient and its derivative.  They predict the next weights;
a further pass measures the exact gradient at a few epochs along that path,
a polynomial in time carries the difference to the epochs between, and the
stretch is stepped through again, until the path no longer moves.  The path is
smooth, so stretches can double in length as the descent slows down.  A
stretch whose polynomial isn't accurate is halved; the shortest ones measure
every epoch and need no polynomial.

The weights are just as smooth in the penalty.  A long grid of penalties is
therefore fitted at a few Chebyshev points, and a polynomial in the penalty gives the others;
more points are taken until it is as accurate as the fits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.session import ship_package

BLOCK_ROWS = 4096
NODES = 12
SWEEPS = 8


def _blocks(df: DataFrame, features, label: str, weight: str | None, group: str | None):
    """Cached NumPy blocks of at most BLOCK_ROWS rows of one group: inputs with a constant column, classes, weights, the group."""
    d = len(features)
    cols = [F.col(f).cast("double") for f in features] + [
        F.lit(1.0), F.col(label).cast("double"), F.col(weight).cast("double") if weight else F.lit(1.0),
        F.col(group).cast("double") if group else F.lit(0.0)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            parts = [a[a[:, -1] == g] for g in np.unique(a[:, -1])]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], names=["cells"])

    def unpack(row):
        a = np.frombuffer(row.cells).reshape(-1, d + 4)
        for at in range(0, len(a), BLOCK_ROWS):
            part = a[at:at + BLOCK_ROWS]
            yield np.ascontiguousarray(part[:, :d + 1]), part[:, d + 1].astype(int), part[:, d + 2].copy(), int(part[0, d + 3])

    slots = df.sparkSession.sparkContext.defaultParallelism
    named = df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)])
    return named.mapInArrow(pack, "cells binary").rdd.coalesce(slots).flatMap(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _probabilities(U: np.ndarray, X: np.ndarray) -> np.ndarray:
    """Probabilities (models, classes, rows) for weights of all classes but the last."""
    W = _all_classes(U)
    Z = (W.reshape(-1, W.shape[-1]) @ X.T).reshape(*W.shape[:-1], len(X))
    Z -= Z.max(axis=-2, keepdims=True)
    np.exp(Z, out=Z)
    Z /= Z.sum(axis=-2, keepdims=True)
    return Z


@dataclass
class SoftmaxModels:
    """Fitted weights ``W`` (groups, models, features + 1, classes); the last feature row is the bias.

    ``passes`` counts the reads of the training rows.
    """

    W: np.ndarray
    lambdas: list
    passes: int

    def logits(self, g: int, m: int, features) -> list:
        Wm = self.W[g, m]
        d = len(features)
        out = []
        for k in range(Wm.shape[1]):
            e = F.lit(float(Wm[d, k]))
            for j, f in enumerate(features):
                e = e + F.lit(float(Wm[j, k])) * F.col(f).cast("double")
            out.append(e)
        return out

    def probabilities(self, g: int, m: int, features) -> list:
        """Max-shifted softmax probabilities as Column expressions, one per class."""
        z = self.logits(g, m, features)
        top = F.greatest(*z) if len(z) > 1 else z[0]
        e = [F.exp(zk - top) for zk in z]
        tot = e[0]
        for x in e[1:]:
            tot = tot + x
        return [x / tot for x in e]


def _all_classes(U: np.ndarray) -> np.ndarray:
    """Weights of every class from those of all but the last: they start at zero and each step keeps their sum there."""
    return np.concatenate([U, -U.sum(axis=-2, keepdims=True)], axis=-2)


class _Gradients:
    """Exact mean gradients of all models, one Spark pass per call; models are (group, penalty) pairs."""

    def __init__(self, blocks, lambdas, n_groups: int, n_classes: int, width: int):
        self.blocks = blocks
        self.G, self.K, self.d = n_groups, n_classes, width
        n = blocks.map(lambda b: len(b[1]) * np.eye(n_groups)[b[3]]).fold(np.zeros(n_groups), lambda a, b: a + b)
        self.n = np.maximum(n, 1.0)[:, None, None, None]
        self.passes = 1
        self.penalise(lambdas)

    def penalise(self, lambdas) -> None:
        """Go on with other penalties."""
        self.M = len(lambdas)
        penalised = np.ones(self.d)
        penalised[-1] = 0.0
        self.ridge = np.asarray(lambdas, dtype=float)[None, :, None, None] * penalised / self.n

    def _sum(self, part, zero):
        self.passes += 1
        return self.blocks.mapPartitions(lambda it: [_total(map(part, it), zero)]).treeReduce(_add_all, depth=2)

    def along(self, path: np.ndarray) -> np.ndarray:
        """Gradients at each point of ``path`` (points, groups, models, classes - 1, width)."""
        K = self.K

        def part(block):
            X, y, w, g = block
            out = np.zeros(path.shape)
            Y = np.eye(K)[:K - 1, y]
            for t, point in enumerate(path):
                R = w * (_probabilities(point[g], X)[:, :K - 1] - Y)
                out[t, g] = (R.reshape(-1, len(X)) @ X).reshape(point[g].shape)
            return (out,)

        total, = self._sum(part, (np.zeros(path.shape),))
        return total / self.n + self.ridge * path

    def with_slope(self, U: np.ndarray):
        """Gradient at ``U`` and its derivative, a (classes - 1) * width square matrix per model."""
        G, M, K, d = self.G, self.M, self.K, self.d
        shape = (G, M, K - 1, d, K - 1, d)

        def part(block):
            X, y, w, g = block
            grad, slope = np.zeros(U.shape), np.zeros(shape)
            P = _probabilities(U[g], X)
            grad[g] = ((w * (P[:, :K - 1] - np.eye(K)[:K - 1, y])).reshape(-1, len(X)) @ X).reshape(U[g].shape)
            for k in range(K - 1):
                for l in range(K - 1):
                    a = w * P[:, k] * ((k == l) - P[:, l] + P[:, K - 1])
                    for m in range(M):
                        slope[g, m, k, :, l, :] = (X.T * a[m]) @ X
            return grad, slope

        grad, slope = self._sum(part, (np.zeros(U.shape), np.zeros(shape)))
        D = (K - 1) * d
        J = slope.reshape(G, M, D, D) / self.n
        ridge = np.broadcast_to(self.ridge, U.shape).reshape(G, M, D)
        return grad / self.n + self.ridge * U, J + ridge[..., None] * np.eye(D)


def _add_all(a, b):
    return tuple(x + y for x, y in zip(a, b))


def _total(parts, zero):
    for p in parts:
        zero = _add_all(zero, p)
    return zero


def _measured_epochs(length: int) -> np.ndarray:
    """Epochs of a stretch at which gradients are measured: all of a short one, else Chebyshev points."""
    if length <= NODES:
        return np.arange(length)
    x = 0.5 * (1 - np.cos(np.pi * np.arange(NODES) / (NODES - 1)))
    return np.unique(np.rint(x * (length - 1)).astype(int))


def _walk(U, g0, J, rate, length, measured, coef):
    """Step through a stretch; ``coef`` is the gradient's difference from its linear form, as a series in time.

    Returns the weights at the measured epochs and after the stretch.
    """
    step = np.zeros_like(U)
    at = []
    wanted = set(measured.tolist())
    scale = 2.0 / max(length - 1, 1)
    basis = None if coef is None else chebyshev.chebvander(np.arange(length) * scale - 1.0, len(coef) - 1)
    flat = None if coef is None else coef.reshape(len(coef), -1)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(length):
            if t in wanted:
                at.append(U + step)
            slope = g0 + (J @ step[..., None])[..., 0]
            if coef is not None:
                slope = slope + (basis[t] @ flat).reshape(U.shape)
            step = step - rate * slope
    return np.array(at), U + step


def _descend(gradients: _Gradients, rate: float, epochs: int, tol: float) -> np.ndarray:
    G, M, K, d = gradients.G, gradients.M, gradients.K, gradients.d
    D = (K - 1) * d
    U = np.zeros((G, M, D))
    done, length = 0, NODES
    while done < epochs:
        g0, J = gradients.with_slope(U.reshape(G, M, K - 1, d))
        g0 = g0.reshape(G, M, D)
        length = min(length, epochs - done)
        while True:
            end = _stretch(gradients, U, g0, J, rate, length, tol)
            if end is not None:
                break
            if length <= NODES:
                raise ValueError(f"descent with rate {rate} diverges")
            length = max(length // 2, NODES)
        U = end
        done += length
        length *= 2
    return U.reshape(G, M, K - 1, d)


def _stretch(gradients, U, g0, J, rate, length, tol):
    """Weights after ``length`` more epochs, or None if the stretch is too long to be followed accurately."""
    G, M, K, d = gradients.G, gradients.M, gradients.K, gradients.d
    measured = _measured_epochs(length)
    series = np.linalg.pinv(chebyshev.chebvander(measured * (2.0 / max(length - 1, 1)) - 1.0, len(measured) - 1))
    path, end = _walk(U, g0, J, rate, length, measured, None)
    for _ in range(max(SWEEPS, length + 1 if length <= NODES else 0)):
        if not np.isfinite(end).all():
            return None
        exact = gradients.along(path.reshape(-1, G, M, K - 1, d)).reshape(path.shape)
        linear = g0 + (J @ (path - U)[..., None])[..., 0]
        coef = np.tensordot(series, exact - linear, axes=1)
        if length > NODES and np.abs(coef[-2:]).max() * rate * length > tol:
            return None
        before = path, end
        path, end = _walk(U, g0, J, rate, length, measured, coef)
        if max(np.abs(path - before[0]).max(), np.abs(end - before[1]).max()) < tol:
            return end
    return None


def _points(gradients: _Gradients, low: float, high: float, rate: float, epochs: int, tol: float) -> int:
    """How many penalties to fit between two: a descent fades by exp(-rate * epochs * penalty / n), whose series sets the number."""
    reach = rate * epochs * (high - low) / (4 * gradients.n[gradients.n > 1].min(initial=np.inf))
    count, term = 1, 1.0
    while term > 0.01 * tol:
        term *= reach / count
        count += 1
    return count + 1


def _descend_grid(gradients: _Gradients, lambdas: np.ndarray, rate: float, epochs: int, tol: float) -> np.ndarray:
    """Weights for every penalty, from descents at Chebyshev points if those are fewer."""
    low, high = lambdas.min(), lambdas.max()
    count = _points(gradients, low, high, rate, epochs, tol)
    while count < len(lambdas):
        x = np.cos(np.pi * (np.arange(count) + 0.5) / count)
        gradients.penalise(low + (high - low) * (x + 1) / 2)
        U = _descend(gradients, rate, epochs, tol)
        series = np.linalg.solve(chebyshev.chebvander(x, count - 1), np.moveaxis(U, 1, 0).reshape(count, -1))
        if np.abs(series[-2:]).max() < 10 * tol:
            found = chebyshev.chebvander(2 * (lambdas - low) / (high - low) - 1, count - 1) @ series
            return np.moveaxis(found.reshape(len(lambdas), U.shape[0], *U.shape[2:]), 0, 1)
        count *= 2
    gradients.penalise(lambdas)
    return _descend(gradients, rate, epochs, tol)


def fit_softmax(df: DataFrame, features, label: str, n_classes: int, lambdas, rate: float, epochs: int,
                weight: str | None = None, group: str | None = None, n_groups: int = 1, tol: float = 1e-8) -> SoftmaxModels:
    """Weights after ``epochs`` descent steps for every (group, lambda); ``label`` holds class indices 0..K-1.

    ``tol`` bounds the error of the weights per stretch of epochs.  A group without rows keeps zero weights.
    Raises ValueError if the rate is so large that the descent diverges.
    """
    ship_package(df.sparkSession)
    blocks = _blocks(df, features, label, weight, group)
    try:
        gradients = _Gradients(blocks, lambdas, n_groups, n_classes, len(features) + 1)
        U = _descend_grid(gradients, np.asarray(lambdas, dtype=float), rate, epochs, tol)
    finally:
        blocks.unpersist()
    return SoftmaxModels(np.swapaxes(_all_classes(U), -1, -2), list(lambdas), gradients.passes)


def predicted_class(probs: list) -> Column:
    """Index of the largest probability, the first on ties."""
    best = F.lit(0)
    top = probs[0]
    for k in range(1, len(probs)):
        better = probs[k] > top
        best = F.when(better, F.lit(k)).otherwise(best)
        top = F.greatest(top, probs[k])
    return best
