"""Fitted z-score scaling: statistics from one table, applied to any other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and sample standard deviation, fitted once and reused.

    ``zero_std`` decides what a column with zero (or undefined) deviation
    becomes: ``'one'`` divides by 1 (the value is only centred) and
    ``'keep'`` leaves the column unchanged.
    """

    columns: tuple
    means: tuple
    stds: tuple
    zero_std: str = "one"

    @classmethod
    def fit(cls, df: DataFrame, columns, zero_std: str = "one") -> "Standardizer":
        cols = list(columns)
        exprs = []
        for c in cols:
            exprs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*exprs).first()
        means = tuple(row[f"m_{c}"] for c in cols)
        stds = tuple(row[f"s_{c}"] for c in cols)
        return cls(tuple(cols), means, stds, zero_std)

    def scale_of(self, c: str) -> float:
        s = self.stds[self.columns.index(c)]
        return 1.0 if (s is None or s == 0.0 or s != s) else float(s)

    def mean_of(self, c: str) -> float:
        m = self.means[self.columns.index(c)]
        return 0.0 if m is None else float(m)

    def is_constant(self, c: str) -> bool:
        s = self.stds[self.columns.index(c)]
        return s is None or s == 0.0 or s != s

    def column(self, c: str, source: Column | None = None) -> Column:
        """The scaled expression of column ``c`` (or of ``source`` in its place)."""
        src = (F.col(c) if source is None else source).cast("double")
        if self.zero_std == "keep" and self.is_constant(c):
            return src
        return (src - F.lit(self.mean_of(c))) / F.lit(self.scale_of(c))

    def transform(self, df: DataFrame, columns=None) -> DataFrame:
        cols = list(columns or self.columns)
        return df.withColumns({c: self.column(c) for c in cols})

    def inverse(self, c: str, scaled: Column) -> Column:
        """Map a scaled value of column ``c`` back to its original units."""
        if self.zero_std == "keep" and self.is_constant(c):
            return scaled
        return scaled * F.lit(self.scale_of(c)) + F.lit(self.mean_of(c))

    def as_rows(self):
        return [(c, m, s) for c, m, s in zip(self.columns, self.means, self.stds)]


def align_columns(df: DataFrame, columns, keep=()) -> DataFrame:
    """The kept columns and then the given ones in order: absent ones are 0, any others are dropped."""
    have = set(df.columns)
    return df.select(*keep, *[F.col(c) if c in have else F.lit(0.0).alias(c) for c in columns])
