import math

import numpy as np
import pytest

from tablelearn.operators import softmax
from tablelearn.operators.neural import MLPConfig, erf, gradients, init_params, forward, row_losses
from tablelearn.operators.softmax import fit_softmax
from tablelearn.operators.trees import grow_forest, split_candidates


def _entropy(y):
    if len(y) == 0:
        return 0.0
    _, c = np.unique(y, return_counts=True)
    p = c / c.sum()
    return float(-(p * np.log2(p)).sum())


def test_best_split_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    X = np.round(rng.normal(size=(80, 2)), 1)
    y = (X[:, 0] + 0.5 * rng.normal(size=80) > 0).astype(int) + 1
    df = spark.createDataFrame([(float(a), float(b), int(c), 1.0) for (a, b), c in zip(X, y)],
                               "f0 double, f1 double, label int, weight double")
    cand = split_candidates(df, ["f0", "f1"], [1, 2]).collect()
    best = [r for r in cand if r["is_best"]][0]
    ref = []
    for fi in range(2):
        for t in np.unique(X[:, fi]):
            left = X[:, fi] <= t
            if left.all():
                continue
            gain = _entropy(y) - (left.sum() * _entropy(y[left]) + (~left).sum() * _entropy(y[~left])) / len(y)
            ref.append((-round(gain, 12), fi, t))
    ref.sort()
    assert (best["fi"], best["threshold"]) == (ref[0][1], ref[0][2])
    assert len(cand) == len(ref)


def test_tree_separates_clean_classes(spark):
    rows = [(float(i), 1 if i < 10 else 2, 1.0, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "f0 double, label int, weight double, tree int")
    forest = grow_forest(df, ["f0"], [1, 2], max_depth=5)
    assert forest.nodes[(0, 1)].threshold == 9.0
    assert forest.nodes[(0, 2)].label == 1 and forest.nodes[(0, 3)].label == 2


def test_importance_is_weighted_gain_per_feature(spark):
    # f0 splits the classes into 4 + 16 rows at the root (gain h0 - 16/20 * h(6, 10)); a second
    # split of the 16-row side on f1 then separates them.
    rows = []
    for i in range(20):
        f0 = 0.0 if i < 4 else 1.0
        label = 1 if i < 4 else (1 if i < 10 else 2)
        f1 = 0.0 if label == 1 else 1.0
        f1 = f1 if i >= 4 else 5.0
        rows.append((f0, f1, label, 1.0, 0))
    df = spark.createDataFrame(rows, "f0 double, f1 double, label int, weight double, tree int")
    forest = grow_forest(df, ["f0", "f1"], [1, 2], max_depth=5)
    y = np.array([r[2] for r in rows])
    f1 = np.array([r[1] for r in rows])
    got = {f: v for _, f, v in forest.importance_rows()}
    # Brute force over every node the tree grew: gain of its split times its share of rows.
    ref = {}
    reach = {1: np.ones(len(rows), bool)}
    cols = {"f0": np.array([r[0] for r in rows]), "f1": f1}
    for (t, nd), n in sorted(forest.nodes.items(), key=lambda kv: kv[0][1]):
        m = reach[nd]
        if n.feature is None:
            continue
        x = cols[forest.features[n.feature]]
        left = m & (x <= n.threshold)
        right = m & (x > n.threshold)
        reach[2 * nd], reach[2 * nd + 1] = left, right
        g = _entropy(y[m]) - (left.sum() * _entropy(y[left]) + right.sum() * _entropy(y[right])) / m.sum()
        ref[forest.features[n.feature]] = ref.get(forest.features[n.feature], 0.0) + g * m.sum() / len(rows)
    assert got.keys() == ref.keys()
    for k in ref:
        assert got[k] == pytest.approx(ref[k], abs=1e-9)


def _descent(X, y, w, k, lam, rate, epochs):
    """Plain full-batch descent in NumPy; returns weights with the bias as last row."""
    n = len(X)
    W, b = np.zeros((X.shape[1], k)), np.zeros(k)
    Y = np.eye(k)[y]
    for _ in range(epochs):
        Z = X @ W + b
        P = np.exp(Z - Z.max(1, keepdims=True))
        P /= P.sum(1, keepdims=True)
        R = w[:, None] * (P - Y)
        W, b = W - rate * (X.T @ R / n + lam / n * W), b - rate * R.sum(0) / n
    return np.vstack([W, b])


@pytest.mark.parametrize("epochs", [1, 7, 2000])
def test_softmax_equals_stepwise_descent(spark, epochs):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(150, 3)) * [1.0, 1.0, 0.1]
    y = np.clip(np.rint(X[:, 0] - X[:, 1] + 0.2 * rng.normal(size=150)) + 1, 0, 2).astype(int)
    w = np.where(y == 1, 2.0, 1.0)
    g = (np.arange(150) % 3 == 0).astype(int)
    df = spark.createDataFrame([(*map(float, x), int(c), float(d), int(e)) for x, c, d, e in zip(X, y, w, g)],
                               "a double, b double, c double, y int, w double, g int")
    models = fit_softmax(df, ["a", "b", "c"], "y", 3, [0.01, 5.0], rate=0.1, epochs=epochs, weight="w", group="g", n_groups=3)
    for gi in range(2):
        for m, lam in enumerate([0.01, 5.0]):
            assert models.W[gi, m] == pytest.approx(_descent(X[g == gi], y[g == gi], w[g == gi], 3, lam, 0.1, epochs), abs=1e-6)
    assert not models.W[2].any()
    assert models.passes < 150


def test_long_grid_of_penalties_equals_stepwise_descent(spark, monkeypatch):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(400, 2))
    y = (X[:, 0] + rng.normal(size=400) > 0).astype(int)
    df = spark.createDataFrame([(*map(float, x), int(c)) for x, c in zip(X, y)], "a double, b double, y int")
    fitted, descend = [], softmax._descend
    monkeypatch.setattr(softmax, "_descend", lambda gradients, *rest: fitted.append(gradients.M) or descend(gradients, *rest))
    lambdas = np.linspace(1e-4, 10.0, 100).tolist()
    models = fit_softmax(df, ["a", "b"], "y", 2, lambdas, rate=0.1, epochs=500)
    assert sum(fitted) <= 20  # far fewer descents than penalties
    for m in (0, 1, 50, 98, 99):
        assert models.W[0, m] == pytest.approx(_descent(X, y, np.ones(400), 2, lambdas[m], 0.1, 500), abs=1e-6)


def test_softmax_says_when_descent_diverges(spark):
    df = spark.createDataFrame([(1e4, 0), (-1e4, 1), (2e4, 1)], "a double, y int")
    with pytest.raises(ValueError):
        fit_softmax(df, ["a"], "y", 2, [1e9], rate=10.0, epochs=500)


def test_erf_approximation():
    for x in np.linspace(-3, 3, 25):
        assert erf(np.array([x]))[0] == pytest.approx(math.erf(x), abs=2e-7)


@pytest.mark.parametrize("act", ["relu", "leaky_relu", "silu", "gelu"])
def test_mlp_gradient_matches_finite_differences(act):
    cfg = MLPConfig(layers=(5, 4, 3), init="torch", seed=3)
    params = init_params(cfg)
    rng = np.random.default_rng(0)
    X = rng.normal(size=(6, 5))
    y = rng.integers(0, 3, size=6)
    g = gradients(params, X, y, act)

    def loss(p):
        P, _ = forward(p, X, act)
        return float(row_losses(P, y).sum())

    eps = 1e-6
    for li in range(2):
        W = params[li][0]
        i, j = 1, 2
        W[i, j] += eps
        up = loss(params)
        W[i, j] -= 2 * eps
        down = loss(params)
        W[i, j] += eps
        assert g[li][0][i, j] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-6)
