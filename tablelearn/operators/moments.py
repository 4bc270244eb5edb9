"""Mergeable second moments: counts, means and centred cross-products.

One aggregate pass yields, per group, the count, the mean vector and the
centred cross-product matrix of a set of columns.  Least squares, ridge,
descent on squared error, discriminant analysis and regression imputation
all need only these, so every fit over any number of penalties, folds or
prefixes costs one scan.  Values are shifted by a first-pass mean before
squaring, which keeps the sums well conditioned; groups merge by addition
(Chan, Golub and LeVeque, 1983).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count ``n``, means ``mean`` (p,) and centred cross-products ``C`` (p, p) of p columns."""

    n: float
    mean: np.ndarray
    C: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        C = self.C + other.C + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, C)

    def minus(self, part: "Moments") -> "Moments":
        """The moments of the rows of ``self`` that are not in ``part``."""
        n = self.n - part.n
        if n <= 0:
            return Moments(0.0, np.zeros_like(self.mean), np.zeros_like(self.C))
        mean = (self.mean * self.n - part.mean * part.n) / n
        d1 = part.mean - self.mean
        d2 = mean - self.mean
        C = self.C - part.C - part.n * np.outer(d1, d1) - n * np.outer(d2, d2)
        return Moments(n, mean, C)

    def std(self) -> np.ndarray:
        if self.n < 2:
            return np.full(len(self.mean), np.nan)
        return np.sqrt(np.maximum(np.diag(self.C), 0.0) / (self.n - 1))

    def sum_sq(self, v: np.ndarray, offset: np.ndarray) -> float:
        """Sum over rows of (v . (z - offset))**2 for row vectors z."""
        d = float(v @ (self.mean - offset))
        return float(v @ self.C @ v) + self.n * d * d


def _pair_name(i: int, j: int) -> str:
    return f"_m_{i}_{j}"


def moments_frame(df: DataFrame, columns, by=None, shift=None) -> DataFrame:
    """One row per group: ``n``, shifted sums ``_s_i`` and cross sums ``_m_i_j`` (i <= j).

    Rows with a NULL in any of the columns are skipped.
    """
    cols = list(columns)
    by = list(by or [])
    if shift is None:
        shift = [0.0] * len(cols)
    d = df.where(F.lit(True) if not cols else _all_present(cols))
    shifted = [(F.col(c).cast("double") - F.lit(float(m))) for c, m in zip(cols, shift)]
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(x).alias(f"_s_{i}") for i, x in enumerate(shifted)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            exprs.append(F.sum(shifted[i] * shifted[j]).alias(_pair_name(i, j)))
    return d.groupBy(*by).agg(*exprs)


def _all_present(cols):
    cond = None
    for c in cols:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return cond


def moments_from_row(row, p: int, shift) -> Moments:
    n = float(row["n"] or 0)
    shift = np.asarray(shift, dtype=float)
    if n == 0:
        return Moments(0.0, np.zeros(p), np.zeros((p, p)))
    s = np.array([row[f"_s_{i}"] for i in range(p)], dtype=float)
    S = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            S[i, j] = S[j, i] = row[_pair_name(i, j)]
    mean = shift + s / n
    C = S - np.outer(s, s) / n
    return Moments(n, mean, C)


def column_means(df: DataFrame, columns) -> list[float]:
    cols = list(columns)
    row = df.where(_all_present(cols)).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return [float(row[c]) if row[c] is not None else 0.0 for c in cols]


WIDE = 16


def _wide_partials(df: DataFrame, cols, by, shift) -> DataFrame:
    """Per task and group, NumPy cross-products of Arrow batches, emitted as (group, slot, value) rows."""
    import pandas as pd

    from tablelearn.session import ship_package

    ship_package(df.sparkSession)
    p = len(cols)
    iu = np.triu_indices(p)
    shift_arr = np.asarray(shift, dtype=float)

    def partial(batches):
        acc = {}
        for pdf in batches:
            pdf = pdf.dropna(subset=cols)
            if pdf.empty:
                continue
            groups = pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]
            for key, sub in groups:
                key = key if isinstance(key, tuple) else (key,)
                X = sub[cols].to_numpy(dtype=float) - shift_arr
                cur = acc.get(key)
                vals = np.concatenate([[len(X)], X.sum(axis=0), (X.T @ X)[iu]])
                acc[key] = vals if cur is None else cur + vals
        recs = []
        for key, vals in acc.items():
            for slot, v in enumerate(vals):
                recs.append((*key, slot, float(v)))
        yield pd.DataFrame(recs, columns=[*by, "_slot", "_v"])

    fields = [df.schema[b].simpleString().split(":", 1)[1] for b in by]
    schema = ", ".join([f"{b} {t}" for b, t in zip(by, fields)] + ["_slot int", "_v double"])
    return df.select(*by, *cols).mapInPandas(partial, schema).groupBy(*by, "_slot").agg(F.sum("_v").alias("_v"))


def collect_moments(df: DataFrame, columns, by=None) -> dict:
    """Moments of complete rows per group, keyed by the tuple of group values (``()`` without groups).

    The result is sized by groups and columns, never by rows.  Narrow column
    sets use one SQL aggregate; wide ones use NumPy cross-products per Arrow
    batch, summed by a small aggregate, to keep the generated code small.
    """
    cols = list(columns)
    shift = column_means(df, cols)
    by = list(by or [])
    out = {}
    p = len(cols)
    if p > WIDE:
        iu = np.triu_indices(p)
        slots = {}
        for r in _wide_partials(df, cols, by, shift).collect():
            slots.setdefault(tuple(r[b] for b in by), {})[r["_slot"]] = r["_v"]
        for key, vals in slots.items():
            v = np.array([vals.get(i, 0.0) for i in range(1 + p + len(iu[0]))])
            n = v[0]
            s = v[1:1 + p]
            S = np.zeros((p, p))
            S[iu] = v[1 + p:]
            S = S + np.triu(S, 1).T
            out[key] = Moments(float(n), np.asarray(shift) + s / n, S - np.outer(s, s) / n)
        if not by and () not in out:
            out[()] = Moments(0.0, np.zeros(p), np.zeros((p, p)))
        return out
    rows = moments_frame(df, cols, by, shift).collect()
    for r in rows:
        out[tuple(r[b] for b in by)] = moments_from_row(r, len(cols), shift)
    if not by and () not in out:
        out[()] = Moments(0.0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    return out
