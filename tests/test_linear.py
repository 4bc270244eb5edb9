import numpy as np
import pytest

from tablelearn.operators import linear
from tablelearn.operators.moments import collect_moments


def _zscore(a):
    a = np.asarray(a, float)
    return (a - a.mean()) / a.std(ddof=1)


def test_simple_ols_fixture(spark):
    x = _zscore([5, 10, 15, 20, 25])
    y = [100, 200, 300, 400, 500]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    m = collect_moments(df, ["x", "y"])[()]
    _, sd = linear.zscore_parts(m, 1)
    b, w = linear.ols_scaled(m, 1, sd)
    assert b == pytest.approx(300)
    assert w[0] * 1.0 == pytest.approx(158.113883, rel=1e-6)


def test_rank_deficient_minimum_norm(spark):
    a = _zscore([5, 10, 15, 20, 25])
    braw = np.array([1, 3, 2, 5, 4], float)
    b = _zscore(braw)
    c = _zscore(15 + 5 * braw)
    y = [100, 200, 250, 400, 350]
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, c, y)], "a double, b double, c double, y double")
    m = collect_moments(df, ["a", "b", "c", "y"])[()]
    w = linear.min_norm_with_intercept(m, 3)
    assert w == pytest.approx([260, 61.488732, 30.744366, 30.744366], rel=1e-6)


def test_ridge_path_matches_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(200, 3))
    y = X @ [1.0, -2.0, 0.5] + rng.normal(size=200) + 4
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)], "a double, b double, c double, y double")
    m = collect_moments(df, ["a", "b", "c", "y"])[()]
    _, sd = linear.zscore_parts(m, 3)
    Z = (X - X.mean(0)) / X.std(0, ddof=1)
    for lam, w in zip([0.1, 10.0], linear.ridge_path(m, 3, sd, [0.1, 10.0])):
        ref = np.linalg.solve(Z.T @ Z + lam * np.eye(3), Z.T @ (y - y.mean()))
        assert w == pytest.approx(ref, rel=1e-8)


def test_moments_minus_and_sum_sq(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(60, 2)) * 1000 + 5e5
    g = np.arange(60) % 3
    df = spark.createDataFrame([(int(k), float(a), float(b)) for k, (a, b) in zip(g, X)], "g int, a double, b double")
    per = collect_moments(df, ["a", "b"], by=["g"])
    total = per[(0,)].merge(per[(1,)]).merge(per[(2,)])
    rest = total.minus(per[(2,)])
    ref = X[g != 2]
    assert rest.mean == pytest.approx(ref.mean(0))
    assert rest.C == pytest.approx((ref - ref.mean(0)).T @ (ref - ref.mean(0)), rel=1e-8)
    v, off = np.array([0.3, -1.0]), np.array([5e5, 4e5])
    assert rest.sum_sq(v, off) == pytest.approx(float((((ref - off) @ v) ** 2).sum()), rel=1e-9)


def test_wide_moments_match_narrow(spark):
    rng = np.random.default_rng(9)
    X = rng.normal(size=(120, 18))
    cols = [f"c{i}" for i in range(18)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in X], ", ".join(f"{c} double" for c in cols)).repartition(4)
    m = collect_moments(df, cols)[()]
    assert m.C == pytest.approx((X - X.mean(0)).T @ (X - X.mean(0)), rel=1e-8, abs=1e-9)


def test_lasso_descent_shrinks(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(100, 3))
    y = X @ [2.0, 0.0, -1.0] + rng.normal(size=100) * 0.1
    G = np.hstack([np.ones((100, 1)), X])
    W, _ = linear.gd_from_gram(G.T @ G, G.T @ y, 100, 0.1, 500, shrink=np.array([0.0, 1e3]) * 0.1 / 100)
    ref = np.linalg.lstsq(G, y, rcond=None)[0]
    assert W[0] == pytest.approx(ref, abs=1e-3)
    assert np.count_nonzero(W[1][1:]) == 0
