"""Discriminant analysis and rebalanced training sets against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import rebalance
from tablelearn.operators.discriminant import LDA
from tablelearn.plans import players


def test_discriminant_scores(spark):
    rng = np.random.default_rng(2)
    y = rng.choice(["a", "b", "c"], 300, p=[0.5, 0.3, 0.2])
    x = rng.normal(size=(300, 2)) @ [[1.0, 0.4], [0.0, 0.7]] + np.select([y == "a", y == "b"], [0.0, 1.5], -2.0)[:, None]
    df = spark.createDataFrame([(k, *map(float, v), str(c)) for k, (v, c) in enumerate(zip(x, y))], "id long, u double, v double, y string")
    model = LDA.fit(df, ["u", "v"], "y")
    pooled = sum(((x[y == c] - x[y == c].mean(axis=0)).T @ (x[y == c] - x[y == c].mean(axis=0)) for c in "abc")) / 300
    expected = []
    for c in "abc":
        a = np.linalg.solve(pooled, x[y == c].mean(axis=0))
        expected.append(x @ a - 0.5 * x[y == c].mean(axis=0) @ a + np.log((y == c).mean()))
    found = [r.s for r in df.orderBy("id").select(F.array(*model.scores(["u", "v"])).alias("s")).collect()]
    assert model.classes == ["a", "b", "c"] and np.allclose(found, np.transpose(expected))


def test_discriminant_without_rows(spark):
    df = spark.createDataFrame([], "u double, y string")
    assert LDA.fit(df, ["u"], "y").scores(["u"]) == []


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame([(k, int(k % 5 == 0), float(k), float(k * k)) for k in range(200)], "id long, y int, a double, b double").repartition(4).cache()


def test_undersample(samples):
    rows = rebalance.undersample(samples, "id", "y").collect()
    assert {r.id for r in rows if r.y == 1} == set(range(0, 200, 5))
    assert len({r.id for r in rows if r.y == 0}) == len([r for r in rows if r.y == 0]) == 40


def test_oversample(samples):
    rows = rebalance.oversample(samples, "id", "y").collect()
    drawn = [r for r in rows if r.y == 1]
    assert sorted(r.draw for r in drawn) == list(range(160)) and len({r.id for r in drawn}) > 20
    assert all(r.id % 5 == 0 and r.a == r.id for r in drawn) and sum(r.draw is None for r in rows) == 160


def test_interpolated_rows_lie_between_their_ends(samples):
    rows = rebalance.interpolate_minority(samples, "id", "y", ["a", "b"]).collect()
    assert sorted(r.synthetic_id for r in rows) == list(range(120)) and all(r.y == 1 and 0 <= r.g < 1 for r in rows)
    for r in rows:
        assert r.a == pytest.approx(r.left_id + r.g * (r.right_id - r.left_id))
        assert r.b == pytest.approx(r.left_id**2 + r.g * (r.right_id**2 - r.left_id**2))


def test_prior_weights(samples):
    assert {(r.y, r.weight) for r in rebalance.prior_weights(samples, "y").collect()} == {(1, 4.0), (0, 1.0)}


def test_forecasts_learn_from_the_past_only(spark, sf001):
    found = players.player_next_season(spark, sf001).toPandas().set_index("season_row_id").sort_index()
    rows = players.valid(players.read_players(spark, sf001)).toPandas()
    rows = rows.sort_values(["player_id", "season", "mp", "season_row_id"], ascending=[True, True, False, True]).drop_duplicates(["player_id", "season"])
    by_player = rows.groupby("player_id")
    rows["career"] = by_player.raptor_total.expanding().mean().to_numpy()
    rows["next"], rows["actual"], rows["history"] = by_player.season.shift(-1), by_player.war_class.shift(-1), by_player.cumcount() > 0
    assert sorted(rows.season_row_id) == found.index.tolist()
    rows["predicted"] = np.nan
    x = rows[["raptor_total", "mp", "pace_impact", "career"]].to_numpy(float)
    for season in rows.season.unique():
        fit, own = (rows.next <= season).to_numpy(), (rows.season == season).to_numpy()
        if rows.history[fit].sum() < 30:
            continue
        y = rows.actual.to_numpy()
        classes = np.unique(y[fit])
        means = np.array([x[fit & (y == c)].mean(axis=0) for c in classes])
        apart = x[fit] - means[np.searchsorted(classes, y[fit])]
        a = np.linalg.solve(apart.T @ apart / fit.sum(), means.T)
        scores = x[own] @ a - 0.5 * (means.T * a).sum(axis=0) + np.log([(y[fit] == c).mean() for c in classes])
        rows.loc[own, "predicted"] = classes[scores.argmax(axis=1)]
    expected = rows.set_index("season_row_id").sort_index()
    assert expected.predicted.notna().any()
    for c in ("predicted", "actual", "season", "war_class"):
        assert np.array_equal(found[c].astype(float), expected[c].astype(float), equal_nan=True)
