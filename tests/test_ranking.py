from pyspark.sql import functions as F

from tablelearn.operators.ranking import add_rank, assign_folds, holdout_split, sample_rows, shuffle_batches, three_way_split


def _ids(spark, n, parts=3):
    return spark.range(n).repartition(parts).withColumnRenamed("id", "key")


def test_rank_is_a_permutation_and_ignores_partitioning(spark):
    a = {r["key"]: r["rank"] for r in add_rank(_ids(spark, 500, 3), "key", 7, "t").collect()}
    b = {r["key"]: r["rank"] for r in add_rank(_ids(spark, 500, 11), "key", 7, "t", bits=3).collect()}
    assert sorted(a.values()) == list(range(500))
    assert a == b


def test_rank_within_groups(spark):
    df = _ids(spark, 300).withColumn("g", (F.col("key") % 3).cast("int"))
    rows = add_rank(df, "key", 1, "g", by=["g"], total_col="n").collect()
    for g in range(3):
        ranks = sorted(r["rank"] for r in rows if r["g"] == g)
        assert ranks == list(range(100))
        assert {r["n"] for r in rows if r["g"] == g} == {100}


def test_holdout_sizes_exact(spark):
    out = holdout_split(_ids(spark, 1488), "key", 0.2).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in out}
    assert sizes == {"validation": 297, "train": 1191}


def test_fold_sizes(spark):
    out = assign_folds(_ids(spark, 13), "key", 5).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in out] == [3, 3, 3, 2, 2]


def test_three_way_split_and_prefix(spark):
    d = three_way_split(_ids(spark, 100), "key", 0.2, 0.25).cache()
    sizes = {r["split"]: r["count"] for r in d.groupBy("split").count().collect()}
    assert sizes == {"test": 20, "validation": 20, "train": 60}
    ranks = sorted(r["train_rank"] for r in d.where("split = 'train'").collect())
    assert ranks == list(range(60))


def test_sample_rows_exact_and_stable(spark):
    a = sorted(r["key"] for r in sample_rows(_ids(spark, 1000, 4), "key", 10).collect())
    b = sorted(r["key"] for r in sample_rows(_ids(spark, 1000, 9), "key", 10).collect())
    assert len(a) == 10 and a == b
    assert len(sample_rows(_ids(spark, 5), "key", 10).collect()) == 5


def test_shuffle_batches_sizes(spark):
    out = shuffle_batches(_ids(spark, 300), "key", 3, 128).groupBy("epoch", "batch").count().collect()
    for e in (1, 2, 3):
        sizes = sorted((r["batch"], r["count"]) for r in out if r["epoch"] == e)
        assert sizes == [(0, 128), (1, 128), (2, 44)]
