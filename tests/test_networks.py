"""Training, saving and scoring of perceptrons on small made-up images."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import neural
from tablelearn.operators.neural import MLPConfig, gradients, init_params, load_network, save_network, score, train_folds, train_mlp, train_networks
from tablelearn.plans.glyphs import suspect_labels

CONFIG = MLPConfig(layers=(6, 8, 3), epochs=12, batch_size=16, rate=0.2, seed=1)


@pytest.fixture(scope="module")
def images(spark):
    rng = np.random.default_rng(0)
    y = np.arange(240) % 3
    X = np.clip(0.2 * rng.random((240, 6)) + np.repeat(np.eye(3), 2, axis=1)[y] * 0.7, 0, 1)
    df = spark.createDataFrame([(i, x.tolist(), int(c)) for i, (x, c) in enumerate(zip(X, y))],
                               "image_id bigint, pixels array<double>, label int")
    return df.where("image_id < 180").cache(), df.where("image_id >= 180").cache()


def test_network_learns_and_is_saved(spark, images, tmp_path):
    train, val = images
    res = train_mlp(train, val, CONFIG)
    assert len(res.history) == 12 and res.history[-1]["val_accuracy"] > 0.95
    path = str(tmp_path / "networks")
    assert load_network(spark, path, "a", CONFIG) is None
    save_network(spark, res, path, "a")
    assert load_network(spark, path, "b", CONFIG) is None
    back = load_network(spark, path, "a", CONFIG)
    assert back.history == res.history
    fresh = score(val.drop("label"), back.params, "relu", ["image_id"]).join(val, "image_id").collect()
    assert np.mean([r["predicted"] == r["label"] for r in fresh]) == pytest.approx(res.history[-1]["val_accuracy"])


@pytest.mark.parametrize("batch_size", [16, None])
def test_weights_do_not_depend_on_tasks(spark, images, batch_size):
    train, val = images
    cfg, found = replace(CONFIG, batch_size=batch_size, epochs=3, dropout=0.1, optimizer="adam"), []
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for tasks in (1, 8):
            spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
            found.append(train_mlp(train.repartition(tasks), val, cfg))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for (a, b), (c, d) in zip(*(r.params for r in found)):
        assert np.allclose(a, c, atol=1e-12) and np.allclose(b, d, atol=1e-12)
    assert found[0].history[-1] == pytest.approx(found[1].history[-1])


def test_networks_train_together_as_they_do_alone(spark, images):
    train, val = images
    configs = {"a": replace(CONFIG, epochs=4), "b": replace(CONFIG, epochs=9, layers=(6, 5, 4, 3), optimizer="adam", rate=0.3, patience=2),
               "c": replace(CONFIG, epochs=2, batch_size=None, l2=0.5)}
    sc = spark.sparkContext
    sc.setJobGroup("together", "together")
    together = train_networks(train, val, configs)
    sc.setJobGroup("longest", "longest")
    alone = {"b": train_mlp(train, val, configs["b"])}
    sc.setJobGroup("rest", "rest")
    jobs = {g: len(sc.statusTracker().getJobIdsForGroup(g)) for g in ("together", "longest")}
    assert jobs["together"] <= jobs["longest"] + 5 * max(0, len(together["a"].history) - len(alone["b"].history))
    alone |= {k: train_mlp(train, val, configs[k]) for k in "ac"}
    for name, res in alone.items():
        assert [h["val_loss"] for h in res.history] == pytest.approx([h["val_loss"] for h in together[name].history])
        assert res.stopped == together[name].stopped


def test_only_measures_reach_the_caller_while_networks_train(spark, images):
    rows = images[0].selectExpr(*neural.IMAGE_COLUMNS, "CAST(image_id % 5 = 0 AS int) AS part")
    first = spark.createDataFrame([("a", 0, None), ("b", 0, None)], neural.WEIGHTS)
    wide = replace(CONFIG, layers=(6, 500, 3), optimizer="adam")
    weights, measured = neural._epoch(rows, first, {"a": (CONFIG, True, 1), "b": (wide, True, 1)}, 1)
    assert {name: len(m) for name, m in measured.items()} == {"a": 7, "b": 7}
    assert [m[2] + m[5] for m in measured.values()] == [180, 180]
    assert {r.name: r.size for r in weights.selectExpr("name", "length(state) AS size").collect()} == {"a": 8 * 83, "b": 8 * 3 * 5003}


def test_full_batch_step_is_plain_descent(images):
    train, val = images
    cfg = replace(CONFIG, batch_size=None, epochs=3)
    rows = train.toPandas()
    X, y = np.stack(rows.pixels).astype(np.float32).astype(float), rows.label.to_numpy()
    params = init_params(cfg)
    for _ in range(3):
        params = [[w - cfg.rate * g / len(y) for w, g in zip(*layer)] for layer in zip(params, gradients(params, X, y, "relu"))]
    for layer, expected in zip(train_mlp(train, val, cfg).params, params):
        assert all(np.allclose(a, b) for a, b in zip(layer, expected))


def test_early_stop_and_best_epoch(images):
    train, val = images
    res = train_mlp(train, val, replace(CONFIG, optimizer="adam", rate=0.5, epochs=30, patience=3, restore_best=True))
    losses = [h["val_loss"] for h in res.history]
    assert res.best_epoch == 1 + losses.index(min(losses))
    if res.stopped:
        assert min(losses[-3:]) >= min(losses[:-3])
    assert math.isfinite(min(losses))


def test_folds_equal_separate_training(images):
    rows = images[0].withColumn("fold", (images[0].image_id % 7 % 3).cast("int"))
    for fold, res in enumerate(train_folds(rows, CONFIG, 3)):
        alone = train_mlp(rows.where(rows.fold != fold), rows.where(rows.fold == fold), CONFIG)
        assert [h["val_loss"] for h in res.history] == pytest.approx([h["val_loss"] for h in alone.history])
        for ours, theirs in zip(res.params, alone.params):
            np.testing.assert_allclose(ours[0], theirs[0], atol=1e-9)


def test_replaced_labels_are_suspect(images):
    # every twentieth label is made wrong for this test
    rows = images[0].union(images[1]).selectExpr("image_id", "pixels", "CAST(IF(image_id % 20 = 7, (label + 1) % 3, label) AS int) AS label")
    found = suspect_labels(rows, replace(CONFIG, epochs=40)).toPandas()
    assert sorted(found.image_id) == list(range(240)) and found.groupby("fold").size().tolist() == [48] * 5
    assert (found.p_label <= found.p_predicted).all()
    usual = found.predicted.map(found.groupby("label").p_label.mean())
    assert (found.suspect == ((found.predicted != found.label) & (found.p_predicted >= usual))).all()
    wrong = found.image_id % 20 == 7
    assert found.suspect[wrong].mean() > 0.5 and found.suspect[~wrong].mean() < 0.05


def test_networks_of_a_shard_train_in_several_tasks(spark):
    images = spark.range(40).selectExpr("id AS image_id", "0 AS label", "array(0.5F) AS pixels", "0 AS part")
    weights = spark.createDataFrame([(n, 0, None) for n in "abc"], neural.WEIGHTS)
    placed = neural._placed(images, weights, list("abc"), MLPConfig(layers=(1, 2), shards=2), 1)
    tasks = placed.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("shard").alias("shards"), F.collect_list("name").alias("names"), F.count("image_id").alias("n")).collect()
    assert len(tasks) == 4 and all(len(t.shards) == 1 for t in tasks)  # four slots for two shards
    assert sorted(n for t in tasks for n in t.names) == list("aabbcc")
    assert sum(t.n for t in tasks) == 80
