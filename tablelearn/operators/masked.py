"""Moments of tables with gaps, in one pass and without a row for every pair of columns.

Tasks turn Arrow batches into a matrix of values and one of what is present; products of the two give counts, sums and
cross-products over the rows that any two columns share.  These states add up, so what is shuffled and collected grows with
columns and tasks, not with rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.moments import Moments
from tablelearn.session import ship_package

#: Share of a column's squares, about a value near its mean, below which its variance is a rounding error.
CONSTANT = 1e-12


def sum_batches(df: DataFrame, columns: list[str], measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``measure``, ``size`` numbers for each matrix of rows by columns, over all rows; a missing value is NaN."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(run, "total array<double>")
    out = np.zeros(size)
    for row in parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect():
        out[row[0]] = row[1]
    return out


def _near_means(df: DataFrame, columns: list[str]) -> np.ndarray:
    """A value near the mean of each column, which keeps sums of squares accurate."""
    row = df.agg(*[F.avg(F.col(c).cast("double")) for c in columns]).first()
    return np.array([x if x is not None and np.isfinite(x) else 0.0 for x in row])


@dataclass
class PairwiseMoments:
    """For columns i and j, over the rows where both are present: ``n``, the mean of i, its sum of squares about that mean, and the cross-product."""

    columns: list[str]
    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: list[str]) -> PairwiseMoments:
        p, shift = len(columns), _near_means(df, columns)

        def measure(x: np.ndarray) -> np.ndarray:
            there = ~np.isnan(x)
            x = np.where(there, x - shift, 0.0)
            there = there.astype(float)
            return np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]).reshape(-1)

        n, sums, squares, cross = sum_batches(df, columns, measure, 4 * p * p).reshape(4, p, p)
        mean = sums / np.maximum(n, 1)
        square = squares - sums * mean
        square[square <= CONSTANT * squares] = 0.0
        return cls(list(columns), n, mean + shift[:, None], square, cross - mean * sums.T)

    def correlation(self) -> np.ndarray:
        """Pearson r of all pairs; NaN where a side is constant or fewer than two rows are shared."""
        scale = np.sqrt(self.square * self.square.T)
        return np.where(scale > 0, self.cross / np.where(scale > 0, scale, 1.0), np.nan)

    def partners(self, column: str, count: int) -> list[str]:
        """The other columns that correlate most with ``column`` in either direction, the earlier one first on ties."""
        at = self.columns.index(column)
        strength = np.abs(self.correlation()[at])
        strength[at] = np.nan
        return [self.columns[k] for k in np.argsort(-strength, kind="stable")[:count] if not np.isnan(strength[k])]


def complete_moments(df: DataFrame, groups: list[list[str]]) -> list[Moments]:
    """Moments of every group of columns over the rows where all of the group are present, in one pass for all groups."""
    columns = list(dict.fromkeys(c for g in groups for c in g))
    places = [[columns.index(c) for c in g] for g in groups]
    shift = _near_means(df, columns)
    sizes = [1 + len(g) + len(g) ** 2 for g in groups]

    def measure(x: np.ndarray) -> np.ndarray:
        out = []
        for own in places:
            z = (x - shift)[:, own]
            z = z[~np.isnan(z).any(axis=1)]
            out += [[len(z)], z.sum(axis=0), (z.T @ z).reshape(-1)]
        return np.concatenate(out)

    found = []
    for own, part in zip(places, np.split(sum_batches(df, columns, measure, sum(sizes)), np.cumsum(sizes)[:-1])):
        n, sums, cross = part[0], part[1 : 1 + len(own)], part[1 + len(own) :].reshape(len(own), -1)
        found.append(Moments(float(n), shift[own] + sums / max(n, 1), cross - np.outer(sums, sums) / max(n, 1)))
    return found


def regression(moments: Moments) -> tuple[float, list[float]] | None:
    """Least squares of the first column on the others: intercept and slopes; None without rows.

    Where predictors depend on each other, the smallest slopes that fit are taken.
    """
    if not moments.n:
        return None
    slopes = np.linalg.lstsq(moments.C[1:, 1:], moments.C[1:, 0], rcond=None)[0]
    return float(moments.mean[0] - slopes @ moments.mean[1:]), slopes.tolist()


class GapSums:
    """Sums of columns for every pattern of gaps, which say what filling gaps does to a column's mean without another pass.

    There are at most 2 ** columns patterns, and no more than rows.
    """

    def __init__(self, df: DataFrame, columns: list[str]):
        gaps = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]).alias("gaps")
        table = df.groupBy(gaps).agg(F.count("*").alias("n"), *[F.sum(F.col(c).cast("double")) for c in columns]).toPandas()
        self.n = table["n"].to_numpy(float)
        self.sums = {c: table.iloc[:, 2 + k].to_numpy(float) for k, c in enumerate(columns)}  # NaN where the column is missing

    def mean(self, column: str) -> float | None:
        known = ~np.isnan(self.sums[column])
        return float(self.sums[column][known].sum() / self.n[known].sum()) if known.any() else None

    def fill(self, column: str, intercept: float, slopes: dict[str, float], means: dict[str, float]) -> None:
        """Fill gaps by a regression; a predictor that is missing itself counts with its given mean."""
        value = self.n * intercept
        for other, slope in slopes.items():
            value = value + slope * np.where(np.isnan(self.sums[other]), self.n * means[other], self.sums[other])
        self.sums[column] = np.where(np.isnan(self.sums[column]), value, self.sums[column])
