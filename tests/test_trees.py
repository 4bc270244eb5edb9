"""Trees against a plain recursive version, with feature draws, missing values and many classes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import trees
from tablelearn.operators.trees import add_votes, bootstrap_weights, grow_forest
from tablelearn.plans import players


def entropy(counts):
    p = counts[counts > 0] / counts.sum()
    return -(p * np.log2(p)).sum()


def plain_tree(x, y, w, kinds, most, node=1, depth=0, draw=None):
    """Nodes as (feature, threshold) or the leaf's class."""
    count = lambda rows: np.bincount(y[rows], w[rows], kinds)
    whole = np.ones(len(y), bool)
    total, best = count(whole), None
    if depth < most and np.count_nonzero(total) > 1 and total.sum() >= 2:
        for f in draw(node) if draw else range(x.shape[1]):
            for t in np.unique(x[:, f]):
                left = x[:, f] <= t
                if left.all():
                    continue
                gain = entropy(total) - (count(left).sum() * entropy(count(left)) + count(~left).sum() * entropy(count(~left))) / total.sum()
                best = min(best or (np.inf,), (-round(gain, 12), f, t))
    if best is None:
        return {node: int(total.argmax())}
    left = x[:, best[1]] <= best[2]
    out = {node: (best[1], best[2])}
    for side, rows in ((2 * node, left), (2 * node + 1, ~left)):
        out |= plain_tree(x[rows], y[rows], w[rows], kinds, most, side, depth + 1, draw)
    return out


def grown(forest, tree):
    return {n: (v.feature, v.threshold) if v.feature is not None else v.label for (t, n), v in forest.nodes.items() if t == tree}


@pytest.mark.parametrize("kinds, bins", [(3, 128), (3, 3), (10, 5)])
def test_trees_are_exact(spark, monkeypatch, kinds, bins):
    monkeypatch.setattr(trees, "BINS", bins)
    monkeypatch.setattr(trees, "FINER", 4)
    rng = np.random.default_rng(kinds * bins)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 6, 300), np.exp(9 * rng.normal(size=300)), np.ones(300)]).astype(float)
    y = np.clip(np.digitize(x[:, 0] + 0.3 * x[:, 1], np.linspace(-1, 2, kinds - 1)) + (rng.random(300) < 0.2), 0, kinds - 1)
    w = rng.integers(1, 4, 300).astype(float)
    rows = [(*map(float, a), int(b), float(c), t) for a, b, c in zip(x, y, w) for t in (0, 2)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, label int, weight double, tree int").repartition(5)
    forest = grow_forest(df, ["a", "b", "c", "d"], list(range(kinds)), max_depth=4, node_features={2: 2}, seed=5)
    assert grown(forest, 0) == plain_tree(x, y, w, kinds, 4)
    draw = lambda node: sorted(np.random.default_rng((5, 2, node)).permutation(4)[:2])
    assert grown(forest, 2) == plain_tree(x, y, w, kinds, 4, draw=draw)


def test_depths_and_missing_values(spark):
    rows = [(1.0, 0, 0), (2.0, 0, 0), (None, 1, 0), (float("nan"), 1, 0), (3.0, 1, 0), (1.5, 1, 0)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "x double, label int, tree int, weight double")
    deep, flat = (grow_forest(df, ["x"], [0, 1], max_depth=d) for d in (3, 1))
    values = np.array([[1.0], [1.5], [2.0], [3.0], [np.nan]])
    assert deep.walk(values)[0, -1].tolist() == [0, 1, 0, 1, 1]
    assert np.array_equal(deep.walk(values)[0, 1], flat.walk(values)[0, -1])
    assert not grow_forest(df.limit(0), ["x"], [0, 1]).nodes


def test_bootstrap_draws_as_many_rows(spark):
    df = spark.range(500).withColumnRenamed("id", "key")
    drawn = bootstrap_weights(df, "key", 3, 1).groupBy("tree").sum("weight").collect()
    assert {r[0]: r[1] for r in drawn} == {0: 500.0, 1: 500.0, 2: 500.0}


@pytest.mark.parametrize("single", [0, 60])
def test_trees_are_exact_in_finer_bins(spark, monkeypatch, single):
    monkeypatch.setattr(trees, "SINGLE_VALUES", single)
    test_trees_are_exact(spark, monkeypatch, 3, 5)


def test_few_passes_find_the_splits(spark, monkeypatch):
    """Two passes at most for every level: values that are left over from the first bins are counted one by one."""
    passes = []
    count = trees._count
    monkeypatch.setattr(trees, "_count", lambda *args: passes.append(1) or count(*args))
    rows = spark.range(20_000).selectExpr("rand(1) AS x", "rand(2) AS y", "1.0 AS weight", "0 AS tree")
    forest = trees.grow_forest(rows.withColumn("label", F.expr("CAST(x + y + rand(3) / 2 > 1.2 AS int)")), ["x", "y"], [0, 1], max_depth=3)
    assert max(n.depth for n in forest.nodes.values()) == 3
    assert len(passes) <= 6


def test_samples_keep_one_row_for_all_trees(spark):
    """Trees of rows that hold their weights in all samples are those of one row for each tree and weight."""
    df = spark.range(300).selectExpr("id AS key", "rand(1) AS x", "rand(2) AS y").withColumn("label", F.expr("CAST(x + y > 1 AS int)")).cache()
    samples = trees.bootstrap_samples(df, "key", 3, 1).withColumn("first", F.lit(2))
    assert samples.count() <= 300
    apart = bootstrap_weights(df, "key", 3, 1).withColumn("tree", F.col("tree") + 2)
    a = grow_forest(samples, ["x", "y"], [0, 1], weight="weights", tree_col="first", max_depth=3)
    b = grow_forest(apart, ["x", "y"], [0, 1], max_depth=3)
    assert a.trees() == b.trees() == [2, 3, 4]
    assert all(grown(a, t) == grown(b, t) for t in a.trees())


def test_forests_of_several_feature_sets_grow_in_the_same_passes(spark, monkeypatch):
    """Each is the forest that its set grows alone, and its votes are no part of the plan that Spark compiles."""
    rows = spark.range(400).selectExpr("id AS season_row_id", "rand(1) AS x0", "rand(2) AS x1", "rand(3) AS x2")
    wide = rows.withColumn("war_class", F.expr("1 + CAST(x0 + x1 > 1 AS int) + CAST(x2 > 0.7 AS int)")).cache()
    narrow = wide.drop("x2").where("season_row_id % 7 > 0")
    passes, count = [], trees._count
    monkeypatch.setattr(trees, "_count", lambda *args: passes.append(1) or count(*args))
    together = players.grow_together([wide, narrow])
    used = len(passes)
    alone = [players._grow(d, f.features, players.FOREST_TREES) for d, f in zip((wide, narrow), together)]
    assert used < len(passes) - used
    for k, (a, b) in enumerate(zip(together, alone)):
        assert [grown(a, k * players.FOREST_TREES + t) for t in b.trees()] == [grown(b, t) for t in b.trees()]
    votes = add_votes(wide, together[0], players.VOTES)
    assert "CASE WHEN x0" not in votes._jdf.queryExecution().toString()
    cols = [F.col(f) for f in alone[0].features]
    share = sum((alone[0].predict(t, cols) == 2).cast("int") for t in alone[0].trees()) / players.FOREST_TREES
    assert not votes.where(F.abs(share - F.col("vote_2")) > 1e-12).count()
