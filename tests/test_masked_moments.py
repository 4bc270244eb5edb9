"""Moments of tables with gaps against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tablelearn.operators.masked import GapSums, PairwiseMoments, complete_moments, regression
from tablelearn.operators.profile import gaussian_kde
from tablelearn.plans import cells

COLUMNS = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + [1e6, 0, -3, 0, 0]
    x[:, 3] = 7.1
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 4] = np.nan
    return pd.DataFrame(x, columns=COLUMNS)


@pytest.fixture(scope="module")
def frame(spark, table):
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in table.to_numpy()]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLUMNS)).repartition(5)


def test_pairwise_correlations(frame, table):
    found = PairwiseMoments.of(frame, COLUMNS)
    expected = table.corr().to_numpy()
    expected[3], expected[:, 3] = np.nan, np.nan  # a constant column
    assert np.allclose(found.correlation(), expected, atol=1e-9, equal_nan=True)
    assert found.n[0, 1] == (table.a.notna() & table.b.notna()).sum()
    assert found.partners("a", 2) == sorted("bc", key=lambda c: -abs(table.a.corr(table[c])))
    assert found.partners("e", 2) == []
    assert not PairwiseMoments.of(frame.limit(0), COLUMNS).n.any()


def test_regressions_on_complete_rows(frame, table):
    for moments, own in zip(complete_moments(frame, [["a", "b"], ["c", "a", "b"], ["a", "e"]]), (["a", "b"], ["c", "a", "b"], None)):
        if own is None:
            assert regression(moments) is None
            continue
        rows = table[own].dropna()
        intercept, slopes = regression(moments)
        expected = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[own[1:]] - rows[own[1:]].mean()]), rows[own[0]], rcond=None)[0]
        assert slopes == pytest.approx(expected[1:], rel=1e-8)
        assert intercept + np.dot(slopes, rows[own[1:]].mean()) == pytest.approx(expected[0])


def test_means_after_filling_gaps(frame, table):
    sums = GapSums(frame, COLUMNS)
    assert sums.mean("a") == pytest.approx(table.a.mean()) and sums.mean("e") is None
    sums.fill("b", 2.5, {"c": -0.5}, {"c": sums.mean("c")})
    sums.fill("a", 1.0, {"b": 3.0}, {"b": sums.mean("b")})
    b = table.b.fillna(2.5 - 0.5 * table.c.fillna(table.c.mean()))
    assert sums.mean("b") == pytest.approx(b.mean())
    assert sums.mean("a") == pytest.approx(table.a.fillna(1 + 3 * b).mean())


def test_density_curves(spark):
    rng = np.random.default_rng(1)
    values = {"x": rng.normal(size=300), "y": rng.exponential(size=50), None: np.arange(9.0), "one": np.ones(1), "flat": np.ones(5)}
    df = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("x", None)], "g string, v double")
    out = gaussian_kde(df, ["g"], "v", 40).toPandas()
    assert len(out) == 120 and set(out.g) == {"x", "y", None}
    for g in ("x", "y", None):
        v, rows = values[g], out[out.g.isna() if g is None else out.g == g].sort_values("point")
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 40)
        expected = np.exp(-0.5 * ((grid[:, None] - v) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        assert np.allclose(rows.x, grid) and np.allclose(rows.density, expected)


def test_imputation_check(spark, sf001):
    out = cells.cell_imputation_check(spark, sf001).toPandas()
    df = cells.read_cells(spark, sf001)
    dev = df.where(df.batch == cells.TRAIN_BATCH)
    fences = cells.fit_fences(dev)
    train, test = (cells.with_codes(cells.mask_outliers(df.where(df.batch == b), fences)).select(*cells.FEATURES).toPandas().astype(float)
                   for b in (cells.TRAIN_BATCH, cells.TEST_BATCH))
    r = train.corr().abs()
    for c in cells.MEASURES:
        own = out[out.column_name == c].set_index("rule")
        hidden = test[c].dropna()
        others = r[c].drop(c).sort_values(ascending=False, kind="stable").index
        guesses = {"median": pd.Series(train[c].median(), hidden.index)}
        for rule, used in (("one", others[:1]), ("two", others[:2])):
            rows = train[[c, *used]].dropna()
            fit = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[used]]), rows[c], rcond=None)[0]
            guesses[rule] = fit[0] + test.loc[hidden.index, used].fillna(train[used].mean()) @ fit[1:]
        for rule, guess in guesses.items():
            assert own.n[rule] == len(hidden) and own.rmse[rule] == pytest.approx(((guess - hidden) ** 2).mean() ** 0.5)
            assert own.mae[rule] == pytest.approx((guess - hidden).abs().mean())
        assert own.is_best.sum() == 1 and own.rmse[own.is_best].iloc[0] == own.rmse.min()
