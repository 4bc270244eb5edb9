"""Profiling aggregates: missing values, class shares, correlations, histograms, densities."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.masked import PairwiseMoments
from tablelearn.session import ship_package


def missing_profile(df: DataFrame, columns, by: str = "batch", extra: dict | None = None) -> DataFrame:
    """Per group and column: rows, NULLs, rows with any NULL among ``columns`` and extra counts.

    One aggregate pass for all columns, then a small unpivot.
    """
    any_null = None
    for c in columns:
        x = F.col(c).isNull()
        any_null = x if any_null is None else any_null | x
    exprs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("rows_any_null")]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    extra = extra or {}
    exprs += [e.alias(k) for k, e in extra.items()]
    agg = df.groupBy(by).agg(*exprs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(columns)
    ])).alias("_p")
    return agg.select(by, "n_rows", "rows_any_null", *extra.keys(), stacked).select(
        by, F.col("_p.column_name").alias("column_name"), F.col("n_rows").cast("long").alias("n_rows"),
        F.col("_p.n_null").cast("long").alias("n_null"), F.col("rows_any_null").cast("long").alias("rows_any_null"),
        *[F.col(k).cast("long").alias(k) for k in extra])


def class_shares(df: DataFrame, by: list[str], label: Column, label_name: str) -> DataFrame:
    """Rows per (group, label) and their share of the group's rows."""
    counts = df.groupBy(*by, label.alias(label_name)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.select(*by, label_name, F.col("n").cast("long"), (F.col("n") / F.sum("n").over(w)).alias("share"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when either side is constant or n < 2."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_pairs(df: DataFrame, columns, ordered: bool = False) -> DataFrame:
    """Pearson r and pairwise-complete counts for each pair (i < j, or every ordered pair) in one pass.

    r is NULL where a side is constant or fewer than two rows are shared.
    """
    cols = list(columns)
    found = PairwiseMoments.of(df, cols)
    r = found.correlation()
    pairs = [(i, j) for i in range(len(cols)) for j in range(len(cols)) if i < j or ordered and i != j]
    rows = [(cols[i], cols[j], int(found.n[i, j]), None if math.isnan(r[i, j]) else float(r[i, j])) for i, j in pairs]
    return df.sparkSession.createDataFrame(rows, "x string, y string, n long, r double")


def unpivot(df: DataFrame, keep: list[str], columns, name: str = "column_name", value: str = "v") -> DataFrame:
    """Long form: one row per (row, column) with the value cast to double."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])).alias("_u")).select(
        *keep, f"_u.{name}", f"_u.{value}")


def gaussian_kde(long: DataFrame, by: list[str], value: str = "v", points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid per group, Scott bandwidth s * n^(-1/5).

    Grid: ``points`` values from min - 3h to max + 3h.  Groups with fewer than
    two values or zero deviation give no rows.  Tasks add up the kernels of their values on
    each group's grid, and only those sums shuffle.
    """
    ship_package(long.sparkSession)
    d = long.where(F.col(value).isNotNull())
    st = d.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"),
                            F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    groups = st.where((F.col("_n") >= 2) & (F.col("_s") > 0)).collect()
    grids = []
    for r in groups:
        h = r["_s"] * r["_n"] ** -0.2
        grids.append((h, np.linspace(r["_lo"] - 3 * h, r["_hi"] + 3 * h, points)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(grids), points))
        for batch in batches:
            group, values = (c.to_numpy() for c in batch.columns)
            for k in np.unique(group):
                h, grid = grids[k]
                own = values[group == k]
                for at in range(0, len(own), 4096):
                    total[k] += np.exp(-0.5 * ((grid[:, None] - own[at:at + 4096]) / h) ** 2).sum(axis=1)
        group, point = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int32)), pa.array(point.astype(np.int32)), pa.array(total[group, point])], names=["_group", "point", "_k"])

    types = dict(long.dtypes)
    kept = ", ".join(f"`{b}` {types[b]}" for b in by)
    names = long.sparkSession.createDataFrame([(*[r[b] for b in by], k) for k, r in enumerate(groups)], f"{kept}, _group int")
    matched = [d[b].eqNullSafe(names[b]) for b in by]
    sums = d.join(F.broadcast(names), matched).select("_group", F.col(value).cast("double")).mapInArrow(run, "_group int, point int, _k double")
    sums = sums.groupBy("_group", "point").agg(F.sum("_k").alias("_k"))
    shape = [(*[r[b] for b in by], k, point, float(x), h, h * r["_n"] * math.sqrt(2 * math.pi))
             for k, (r, (h, grid)) in enumerate(zip(groups, grids)) for point, x in enumerate(grid)]
    grid = long.sparkSession.createDataFrame(shape, f"{kept}, _group int, point int, x double, bandwidth double, _weight double")
    return grid.join(sums, ["_group", "point"], "left").select(*by, "point", "x", (F.coalesce("_k", F.lit(0.0)) / F.col("_weight")).alias("density"), "bandwidth")


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram between min and max: bin, edges, count and density; empty bins included.

    The maximum falls in the last bin; a constant column gives one bin 0 of density 1.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    schema = "bin int, lower double, upper double, count bigint, density double"
    if st["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(st["lo"]), float(st["hi"]), int(st["n"])
    if hi == lo:
        return spark.createDataFrame([(0, lo, hi, n, 1.0)], schema)
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"), (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        "count", (F.col("count") / F.lit(n * w)).alias("density"))


def duplicate_rows(df: DataFrame, columns, by: list[str]) -> DataFrame:
    """Rows beyond the first in each group of equal rows (NULL equals NULL), per ``by`` group."""
    g = df.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("_c"))
    return g.groupBy(*by).agg(F.sum(F.col("_c") - 1).cast("long").alias("n_duplicates"))
