import pytest
from pyspark.sql import functions as F

from tablelearn.operators import metrics
from tablelearn.operators.curves import row_curve, row_curve_areas, threshold_curve, threshold_curve_areas


def test_three_f1_conventions(spark):
    rows = list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 2, 2]))
    df = spark.createDataFrame(rows, "label int, pred int")
    conf = metrics.confusion_counts(df, F.col("label"), F.col("pred"), [0, 1, 2, 3])
    s = metrics.summary(conf, 4).first()
    assert s["f1_of_macro"] == pytest.approx(0.693333, abs=1e-6)
    assert s["macro_f1_all"] == pytest.approx(0.491667, abs=1e-6)
    assert s["macro_f1_supported"] == pytest.approx(0.655556, abs=1e-6)
    assert conf.count() == 16


def _tied(spark):
    rows = list(zip(range(6), [0.9, 0.9, 0.7, 0.4, 0.4, 0.1], [1, 0, 1, 0, 1, 0]))
    return spark.createDataFrame(rows, "key long, score double, label int").withColumn("g", F.lit(1))


def test_row_curve_areas_fixture(spark):
    df = _tied(spark)
    curve = row_curve(df, "score", F.col("label") == 1, "key")
    a = row_curve_areas(curve, anchored=True).first()
    assert a["roc_auc"] == pytest.approx(0.666667, abs=1e-6)
    assert a["pr_auc"] == pytest.approx(0.711111, abs=1e-6)
    b = row_curve_areas(curve, anchored=False).first()
    assert b["roc_auc"] == pytest.approx(0.666667, abs=1e-6)
    assert b["pr_auc"] == pytest.approx(0.377778, abs=1e-6)


def test_threshold_curve_areas_fixture(spark):
    df = _tied(spark)
    curve = threshold_curve(df, "score", F.col("label") == 1, ["g"])
    a = threshold_curve_areas(curve, ["g"]).first()
    assert a["roc_threshold"] == pytest.approx(0.611111, abs=1e-6)
    assert a["pr_threshold"] == pytest.approx(0.405556, abs=1e-6)
    assert curve.count() == 4


def test_prefix_sums_many_partitions(spark):
    from tablelearn.operators.curves import prefix_sums

    df = spark.range(2000).select((F.col("id") % 2).alias("g"), F.col("id").alias("k"), F.lit(1).alias("one"))
    out = prefix_sums(df.repartition(7), [F.col("k").asc()], {"one": F.col("one")}, by=["g"], partitions=16).collect()
    for r in out:
        assert r["cum_one"] == r["k"] // 2 + 1
