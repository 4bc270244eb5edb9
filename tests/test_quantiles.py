import numpy as np
import pytest

from tablelearn.operators.quantiles import exact_percentiles


def test_quartile_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_percentiles(df, [], "v", [0.25, 0.5, 0.75]).first()
    assert (r["q0"], r["q1"], r["q2"]) == pytest.approx((1.75, 2.5, 4.75))


def test_matches_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(0)
    vals = np.round(rng.normal(size=3000), 1)
    g = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, vals)] + [(1, None)], "g int, v double")
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
    for k in range(3):
        ref = np.percentile(vals[g == k], [10, 50, 90])
        assert (out[k]["q0"], out[k]["q1"], out[k]["q2"]) == pytest.approx(tuple(ref))
        assert out[k]["n"] == int((g == k).sum())


@pytest.mark.parametrize("limit", [7, 200])
def test_narrowing_passes_match_numpy(spark, limit):
    # A third of the rows share one value, so brackets hit a large tie group while they narrow.
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=1200), np.full(600, 0.25), rng.exponential(size=200) * 50])
    g = rng.integers(0, 2, size=len(vals))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, vals)], "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs, limit=limit).collect()}
    for k in range(2):
        ref = np.percentile(vals[g == k], [p * 100 for p in probs])
        assert tuple(out[k][f"q{i}"] for i in range(len(probs))) == pytest.approx(tuple(ref))


def test_single_value_and_single_row_groups(spark):
    df = spark.createDataFrame([(0, 5.0)] * 40 + [(1, 2.0)], "g int, v double")
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.75], limit=3).collect()}
    assert (out[0]["q0"], out[0]["q1"], out[0]["n"]) == (5.0, 5.0, 40)
    assert (out[1]["q0"], out[1]["q1"], out[1]["n"]) == (2.0, 2.0, 1)
