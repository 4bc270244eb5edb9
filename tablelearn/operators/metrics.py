"""Classification metrics from one grouped count of (label, prediction).

Rows are counted once by (groups, label, prediction); every metric below is
computed from that small table (classes squared rows per group).  Three
macro-F1 conventions are kept apart by name:

* ``f1_of_macro``: 2PR / (P + R + 1e-10) of the macro precision and recall,
  averaged over the classes present in the truth;
* ``macro_f1_all``: mean of per-class F1 over all declared classes;
* ``macro_f1_supported``: mean of per-class F1 over classes with support.

A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

F1_EPS = 1e-10


def _div0(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def class_grid(spark: SparkSession, classes) -> DataFrame:
    return spark.createDataFrame([(int(c),) for c in classes], "c int")


def confusion_counts(df: DataFrame, label: Column, pred: Column, classes, by: list[str] | None = None) -> DataFrame:
    """Dense confusion counts: one row per (groups, label, predicted) over the declared classes, zeros included."""
    by = list(by or [])
    spark = df.sparkSession
    counts = df.groupBy(*by, label.cast("int").alias("label"), pred.cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    cls = F.array(*[F.lit(int(c)) for c in classes])
    if by:
        grid = counts.select(*by).distinct()
    else:
        grid = spark.range(1).select()
    grid = grid.withColumn("label", F.explode(cls)).withColumn("predicted", F.explode(cls))
    out = grid.join(counts, [*by, "label", "predicted"], "left")
    return out.select(*by, "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def with_row_share(conf: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    w = Window.partitionBy(*by, "label")
    return conf.withColumn("row_share", _div0(F.col("n"), F.sum("n").over(w)))


def per_class(conf: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (groups, class): tp, support, predicted total, precision, recall, F1 (0 when undefined)."""
    by = list(by or [])
    tp = conf.where(F.col("label") == F.col("predicted")).select(*by, F.col("label").alias("c"), F.col("n").alias("tp"))
    sup = conf.groupBy(*by, F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    pt = conf.groupBy(*by, F.col("predicted").alias("c")).agg(F.sum("n").alias("pred_total"))
    d = sup.join(pt, [*by, "c"], "full").join(tp, [*by, "c"], "left").fillna(0, ["tp", "support", "pred_total"])
    d = d.withColumn("precision", _div0(F.col("tp"), F.col("pred_total"))).withColumn(
        "recall", _div0(F.col("tp"), F.col("support")))
    return d.withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def summary(conf: DataFrame, n_classes: int, by: list[str] | None = None) -> DataFrame:
    """n, accuracy, macro precision / recall over supported classes and the three F1 conventions."""
    by = list(by or [])
    pc = per_class(conf, by)
    sup = F.col("support") > 0
    agg = pc.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("_tp"),
        F.avg(F.when(sup, F.col("precision"))).alias("macro_precision"),
        F.avg(F.when(sup, F.col("recall"))).alias("macro_recall"),
        (F.sum("f1") / F.lit(float(n_classes))).alias("macro_f1_all"),
        F.avg(F.when(sup, F.col("f1"))).alias("macro_f1_supported"),
    )
    P, R = F.coalesce(F.col("macro_precision"), F.lit(0.0)), F.coalesce(F.col("macro_recall"), F.lit(0.0))
    return agg.select(
        *by, F.col("n").cast("long"), _div0(F.col("_tp"), F.col("n")).alias("accuracy"),
        P.alias("macro_precision"), R.alias("macro_recall"),
        (2 * P * R / (P + R + F.lit(F1_EPS))).alias("f1_of_macro"),
        F.coalesce(F.col("macro_f1_all"), F.lit(0.0)).alias("macro_f1_all"),
        F.coalesce(F.col("macro_f1_supported"), F.lit(0.0)).alias("macro_f1_supported"))


def binary_counts(df: DataFrame, label: Column, pred: Column, by: list[str] | None = None) -> DataFrame:
    """tp, tn, fp, fn and accuracy, precision, recall, F1 of the positive class 1."""
    by = list(by or [])
    y, p = label.cast("int"), pred.cast("int")
    agg = df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    return with_binary_rates(agg)


def with_binary_rates(agg: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    prec = _div0(tp, tp + fp)
    rec = _div0(tp, tp + fn)
    return agg.withColumns({
        "tp": tp.cast("long"), "tn": tn.cast("long"), "fp": fp.cast("long"), "fn": fn.cast("long"),
        "accuracy": _div0(tp + tn, tp + tn + fp + fn), "precision": prec, "recall": rec,
        "f1": _div0(2 * prec * rec, prec + rec)})


def one_vs_rest_rates(conf: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per class: precision and recall averaged over the class and its complement (classes present in truth)."""
    by = list(by or [])
    pc = per_class(conf, by)
    d = pc.withColumn("_total", F.sum("support").over(Window.partitionBy(*by) if by else Window.partitionBy()))
    tp, support, pt, total = F.col("tp"), F.col("support"), F.col("pred_total"), F.col("_total")
    fp, fn = pt - tp, support - tp
    tn = total - tp - fp - fn
    neg_support = tn + fp
    p_pos, p_neg = _div0(tp, tp + fp), _div0(tn, tn + fn)
    r_pos, r_neg = _div0(tp, tp + fn), _div0(tn, tn + fp)
    n_present = (support > 0).cast("int") + (neg_support > 0).cast("int")
    prec = _div0(F.when(support > 0, p_pos).otherwise(0.0) + F.when(neg_support > 0, p_neg).otherwise(0.0), n_present)
    rec = _div0(F.when(support > 0, r_pos).otherwise(0.0) + F.when(neg_support > 0, r_neg).otherwise(0.0), n_present)
    return d.select(*by, "c", prec.alias("precision_ovr"), rec.alias("recall_ovr")).withColumn(
        "f1_ovr", 2 * F.col("precision_ovr") * F.col("recall_ovr") / (F.col("precision_ovr") + F.col("recall_ovr") + F.lit(F1_EPS)))
