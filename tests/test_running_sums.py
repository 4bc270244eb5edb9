"""Running sums over more rows than a range sample sees, and what rests on them."""

import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators.curves import prefix_sums, row_curve, row_curve_areas
from tablelearn.operators.trees import split_candidates


def test_every_running_count_once(spark):
    rows = spark.range(400_000).select(
        (F.xxhash64("id") % 1000).alias("score"), "id", F.lit("kept").alias("other"), (F.col("id") % 3).alias("part")
    )
    out = prefix_sums(rows, [F.col("score").asc(), F.col("id").asc()], {"n": F.lit(1), "x": F.col("score")})
    row = out.agg(F.count_distinct("cum_n"), F.min("cum_n"), F.max("cum_n"), F.count_distinct("other"), F.max("cum_x")).first()
    assert tuple(row)[:4] == (400_000, 1, 400_000, 1)
    by = prefix_sums(rows, [F.col("score").asc(), F.col("id").asc()], {"n": F.lit(1)}, ["part"])
    counts = by.groupBy("part").agg(F.count_distinct("cum_n").alias("d"), F.max("cum_n").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.d == r.m == r.n for r in counts) and sum(r.n for r in counts) == 400_000


def test_curve_areas_over_many_rows(spark):
    df = spark.range(200_000).select("id", (F.xxhash64("id") % 10_000 / 10_000).alias("score"))
    df = df.withColumn("y", (F.col("score") + F.xxhash64(F.lit(1), "id") % 10_000 / 10_000 > 0.3).cast("int"))
    found = row_curve_areas(row_curve(df, "score", F.col("y"), "id")).first()
    rows = np.array([tuple(r) for r in df.select("score", "id", "y").collect()])
    y = rows[np.lexsort((rows[:, 1], -rows[:, 0])), 2]
    tp, fp = np.cumsum(y), np.cumsum(1 - y)
    tpr, fpr, precision = (np.concatenate([[start], x]) for start, x in ((0, tp / tp[-1]), (0, fp / fp[-1]), (1, tp / (tp + fp))))
    assert np.isclose(found.roc_auc, np.trapezoid(tpr, fpr))
    assert np.isclose(found.pr_auc, np.trapezoid(precision, tpr))


def test_best_split_over_many_values(spark):
    df = spark.range(60_000).select((F.xxhash64("id") % 1_000_003 / 1000).alias("a"), (F.xxhash64(F.lit(7), "id") % 1_000_003 / 1000).alias("b"), F.lit(1.0).alias("weight"))
    df = df.withColumn("label", (F.col("b") > 250).cast("int"))
    best = split_candidates(df, ["a", "b"], [0, 1]).where("is_best").collect()
    assert len(best) == 1 and best[0].fi == 1
    assert best[0].threshold == df.where("label = 0").agg(F.max("b")).first()[0]
    assert best[0].n_left == df.where("label = 0").count()
