"""Running totals over a global order, and the ROC / precision-recall curves built on them.

``prefix_sums`` never sorts all rows in one task: rows are range-partitioned
on (group, order) so a large group spans many partitions, each partition
computes its own running totals, and the small table of per-partition totals
(at most partitions + groups rows) supplies each partition's offset.  Range
boundaries come from a sample and differ each time Spark draws one, so the
partitioned rows are written once and both sums read them.  The curve areas
need no ``lag``: a point's predecessor is its running total minus its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import stored


def prefix_sums(df: DataFrame, order: list[Column], sums: dict, by: list[str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``cum_<name>`` = running sum of each expression in ``sums`` over ``order`` within groups ``by``.

    ``order`` must be a total order (end it with a unique key).
    """
    by = list(by or [])
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.withColumns({f"_ps_{k}": v for k, v in sums.items()})
    keys = [F.col(b).asc() for b in by] + list(order)
    ranged = stored(d.repartitionByRange(parts, *keys).withColumn("_pid", F.spark_partition_id()), "running-sums")
    local_w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_loc_{k}": F.sum(f"_ps_{k}").over(local_w) for k in sums})
    totals = ranged.groupBy("_pid", *by).agg(*[F.sum(f"_ps_{k}").alias(f"_tot_{k}") for k in sums])
    off_w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *by, *[F.coalesce(F.sum(f"_tot_{k}").over(off_w), F.lit(0)).alias(f"_off_{k}") for k in sums])
    out = local.join(F.broadcast(offsets), ["_pid", *by], "inner")
    out = out.withColumns({f"cum_{k}": F.col(f"_loc_{k}") + F.col(f"_off_{k}") for k in sums})
    drop = ["_pid"] + [f"_{p}_{k}" for k in sums for p in ("ps", "loc", "off")]
    return out.drop(*drop)


def _div0(a: Column, b: Column, default: float = 0.0) -> Column:
    return F.when(b == 0, F.lit(default)).otherwise(a.cast("double") / b.cast("double"))


def row_curve(df: DataFrame, score: str, label: Column, key: str, by: list[str] | None = None) -> DataFrame:
    """One point per row, rows by score descending then key ascending: tpr, fpr, precision at each prefix.

    Also carries the previous point's values (``tpr_prev`` ...), with the
    anchor (0, 0) and precision 1 before the first row, and ``point`` = prefix length.
    """
    by = list(by or [])
    d = df.withColumn("_y", label.cast("long"))
    # Without groups, one constant group keeps the totals an aggregate (one row per group) instead of a window over every row.
    groups = by or ["_g"]
    if not by:
        d = d.withColumn("_g", F.lit(0))
    totals = d.groupBy(*groups).agg(F.sum("_y").alias("_P"), F.count(F.lit(1)).alias("_T"))
    cum = prefix_sums(d, [F.col(score).desc(), F.col(key).asc()], {"tp": F.col("_y"), "i": F.lit(1)}, groups)
    cum = cum.join(F.broadcast(totals), groups, "inner")
    cum = cum.withColumn("_N", F.col("_T") - F.col("_P")).withColumn("cum_fp", F.col("cum_i") - F.col("cum_tp"))
    tp_prev = F.col("cum_tp") - F.col("_y")
    i_prev = F.col("cum_i") - 1
    fp_prev = i_prev - tp_prev
    return cum.select(
        *by, F.col(key), F.col("cum_i").cast("long").alias("point"),
        _div0(F.col("cum_tp"), F.col("_P")).alias("tpr"), _div0(F.col("cum_fp"), F.col("_N")).alias("fpr"),
        _div0(F.col("cum_tp"), F.col("cum_i")).alias("precision"),
        _div0(tp_prev, F.col("_P")).alias("tpr_prev"), _div0(fp_prev, F.col("_N")).alias("fpr_prev"),
        F.when(i_prev == 0, F.lit(1.0)).otherwise(tp_prev / i_prev).alias("precision_prev"),
    )


def trapezoid(x: str, y: str, x_prev: str, y_prev: str, include: Column | None = None) -> Column:
    """Aggregate: sum of (x - x_prev) (y + y_prev) / 2 over the rows selected by ``include``."""
    seg = (F.col(x) - F.col(x_prev)) * (F.col(y) + F.col(y_prev)) / 2
    if include is not None:
        seg = F.when(include, seg).otherwise(F.lit(0.0))
    return F.coalesce(F.sum(seg), F.lit(0.0))


def row_curve_areas(curve: DataFrame, by: list[str] | None = None, anchored: bool = True) -> DataFrame:
    """ROC and PR trapezoid areas of per-row curves; without the anchor the first segment is left out."""
    by = list(by or [])
    inc = None if anchored else (F.col("point") > 1)
    return curve.groupBy(*by).agg(trapezoid("fpr", "tpr", "fpr_prev", "tpr_prev", inc).alias("roc_auc"),
                                  trapezoid("tpr", "precision", "tpr_prev", "precision_prev", inc).alias("pr_auc"))


def threshold_curve(df: DataFrame, score: str, positive: Column, by: list[str]) -> DataFrame:
    """One point per distinct score t (score >= t), per group: tp, fp, tpr, fpr, precision.

    Rows are first collapsed to (group, score) counts, so tied scores never
    meet in one task beyond a single count.
    """
    d = df.select(*by, F.col(score).alias("threshold"), positive.cast("long").alias("_y"))
    g = d.groupBy(*by, "threshold").agg(F.sum("_y").alias("_tp"), F.count(F.lit(1)).alias("_c"))
    totals = d.groupBy(*by).agg(F.sum("_y").alias("_P"), F.count(F.lit(1)).alias("_T"))
    cum = prefix_sums(g, [F.col("threshold").desc()], {"tp": F.col("_tp"), "c": F.col("_c")}, by)
    cum = cum.join(F.broadcast(totals), by, "inner").withColumn("_N", F.col("_T") - F.col("_P"))
    tp = F.col("cum_tp")
    fp = F.col("cum_c") - F.col("cum_tp")
    tp_prev = tp - F.col("_tp")
    c_prev = F.col("cum_c") - F.col("_c")
    fp_prev = c_prev - tp_prev
    return cum.select(
        *by, "threshold", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        _div0(tp, F.col("_P")).alias("tpr"), _div0(fp, F.col("_N")).alias("fpr"),
        _div0(tp, F.col("cum_c")).alias("precision"),
        _div0(tp_prev, F.col("_P")).alias("tpr_prev"), _div0(fp_prev, F.col("_N")).alias("fpr_prev"),
        _div0(tp_prev, c_prev).alias("precision_prev"), (c_prev == 0).alias("is_first"),
    )


def threshold_curve_areas(curve: DataFrame, by: list[str]) -> DataFrame:
    """Trapezoid areas over the per-threshold points in descending threshold order, no anchor."""
    inc = ~F.col("is_first")
    return curve.groupBy(*by).agg(trapezoid("fpr", "tpr", "fpr_prev", "tpr_prev", inc).alias("roc_threshold"),
                                  trapezoid("tpr", "precision", "tpr_prev", "precision_prev", inc).alias("pr_threshold"))
