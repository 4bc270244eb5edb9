"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X, spread over all tasks.  A pass sums the Gram matrix of
its rows, whose Cholesky factor R makes the columns of X R^-1 nearly orthogonal.  Further passes do the same to the
rows that triangular solves with all earlier factors give, until the columns are orthogonal.  The product of the
factors then has the singular values of X, without the loss of small ones that the eigenvalues of a
covariance matrix suffer from.  A small shift keeps each factorisation possible when columns depend on each other.

Only sums and Gram matrices, sized by dimensions, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches
from tablelearn.session import stored

#: Steps in one unit of a vector's entries, and what is added so that none is negative.
STEPS, OFFSET = 64, 1_000_000
#: Tasks that add up the sums of all others before the driver does.
MERGERS = 16
#: Passes after which the columns count as orthogonal in any case.
MOST_PASSES = 8
#: Share of the largest deviation below which a component only holds rounding errors.
LEAST_DEVIATION = 1e-11


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole and finite, with its entries as whole numbers in the column ``_x``.

    Rows whose vector has another length than most are left out too; equally common lengths: the longer one stays.
    """
    wide = F.col(vector).cast("array<double>")
    whole = F.forall(wide, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(wide) > 0)
    rows = df.where(whole).withColumn("_x", F.transform(wide, lambda c: F.floor(STEPS * c).cast("long") + OFFSET))
    sizes = rows.groupBy(F.size("_x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    return rows.where(F.size("_x") == (sizes["size"] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum of ``measure`` over all vectors, taken in batches; None without rows.

    Each task adds up its own, a few tasks add up those sums, and the driver adds the few.
    """

    def add(batches: Iterator[pa.RecordBatch], measure: Callable) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.from_numpy_dtype(total.dtype)))], names=["total"])

    parts = map_batches(vectors, partial(add, measure=measure), f"total array<{kind}>").repartition(MERGERS)
    parts = map_batches(parts, partial(add, measure=lambda rows: rows.sum(axis=0)), f"total array<{kind}>").collect()
    return np.sum([r.total for r in parts], axis=0) if parts else None


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less the mean; the difference is exact before the division."""
    return (n * x - sums) / n


def orthogonal_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of the centred vectors' QR decomposition."""
    factors, size = [], len(sums)

    def gram(x: np.ndarray) -> np.ndarray:
        rows = _centred(x, n, sums).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return (rows @ rows.T).reshape(-1)

    while len(factors) < MOST_PASSES:
        found = summed(vectors, gram, "double").reshape(size, size)
        scale = np.trace(found)
        if not scale:
            return np.zeros((size, size))
        spread = np.linalg.eigvalsh(found)
        factors.append(np.linalg.cholesky(found + np.eye(size) * scale * size * np.finfo(float).eps).T)
        if len(factors) > 1 and np.all((np.abs(spread - 1) < 1e-9) | (spread < 1e-9)):
            break
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    return whole


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their first principal components, scaled to a variance of 1.

    Entries are first rounded down to whole ``STEPS``-ths.  Mean and components are those of all different vectors, so that
    copies don't weigh more.  A row for each vector and component: ``key``, ``component`` from 1 by falling variance,
    ``n`` different vectors, ``deviation`` (the sum of squares of n times the vector less the sum of all, exact; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance
    of the whitened vectors is from the identity, at most).

    Rows without a vector, with null or infinite entries or with another length than most are left out; repeated rows are
    all kept.  Components without variance have no rows, so that equal vectors or an empty table give an empty result.  Other columns are not read.
    """
    rows = whole_vectors(df.select(key, vector), vector).select(key, "_x")
    vectors = stored(rows.select("_x").distinct(), "different-vectors")
    schema = f"`{key}` {dict(df.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    totals = summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if totals is None:
        return df.sparkSession.createDataFrame([], schema)
    sums, n = totals[:-1], int(totals[-1])
    _, deviations, axes = np.linalg.svd(orthogonal_factor(vectors, n, sums))
    variance = deviations**2 / n
    used = int(np.sum(deviations[:components] > LEAST_DEVIATION * deviations[0])) if deviations[0] else 0
    if not used:
        return df.sparkSession.createDataFrame([], schema)
    axes = axes[:used]
    axes = axes * np.sign(axes[np.arange(used), np.abs(axes).argmax(axis=1)])[:, None]  # the same signs in every run
    to_white = axes.T / np.sqrt(variance[:used])
    explained = variance[:used] / variance.sum()

    def moments(x: np.ndarray) -> np.ndarray:
        white = _centred(x, n, sums) @ to_white
        return np.append(white.sum(axis=0), white.T @ white)

    found = summed(vectors, moments, "double") / n
    covariance = found[used:].reshape(used, used) - np.outer(found[:used], found[:used])
    error = float(np.abs(covariance - np.eye(used)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            copies, count = np.repeat(np.arange(len(x)), used), len(x)
            arrays = [
                batch.column(0).take(pa.array(copies)),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), count)),
                pa.array(np.full(len(copies), n)),
                pa.array((apart**2).sum(axis=1)[copies], mask=~fits[copies]),
                pa.array((_centred(x, n, sums) @ to_white).reshape(-1)),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(len(copies), error)),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, run, schema)
