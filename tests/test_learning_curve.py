from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.ranking import add_rank
from tablelearn.plans import houses
from tablelearn.sources.tables import HOUSES


def _fit_mse(X, y, Xv, yv):
    """Least squares with intercept on z-scored columns (zero deviation read as 1), minimum norm."""
    mu = X.mean(axis=0)
    sd = X.std(axis=0, ddof=1)
    sd = np.where(~np.isfinite(sd) | (sd == 0), 1.0, sd)
    A = np.hstack([np.ones((len(X), 1)), (X - mu) / sd])
    w = np.linalg.pinv(A) @ y
    Av = np.hstack([np.ones((len(Xv), 1)), (Xv - mu) / sd])
    return float(np.mean((A @ w - y) ** 2)), float(np.mean((Av @ w - yv) ** 2))


def test_learning_curve_matches_prefix_fits(spark, sf001):
    step = 50
    got = houses.house_learning_curve(spark, sf001, step=step).orderBy("m").toPandas()
    rows = houses.clean_export_rows(houses.house_prepared_features(spark, sf001))
    train = add_rank(rows.where(F.col("split") == "train"), "listing_id", houses.SEED, "curve", rank_col="_r")
    tr = train.orderBy("_r").toPandas()
    va = rows.where(F.col("split") == "validation").toPandas()
    X, y = tr[houses.FEATURES].to_numpy(float), tr["precio"].to_numpy(float)
    Xv, yv = va[houses.FEATURES].to_numpy(float), va["precio"].to_numpy(float)
    ms = list(range(step, len(tr) + 1, step))
    assert got["m"].tolist() == ms
    assert set(got["n_val"]) == {len(va)}
    for m, t, v in zip(got["m"], got["train_mse"], got["val_mse"]):
        et, ev = _fit_mse(X[:m], y[:m], Xv, yv)
        assert t == pytest.approx(et, rel=1e-6, abs=1e-6 * np.var(y))
        assert v == pytest.approx(ev, rel=1e-6)


def test_features_are_derived_once(spark, sf001, monkeypatch):
    kept, split = [], houses.clean_export_rows
    monkeypatch.setattr(houses, "clean_export_rows", lambda dev: kept.append(dev.storageLevel.useDisk) or split(dev))
    assert houses.house_learning_curve(spark, sf001).columns
    assert kept == [True]


@pytest.mark.parametrize("step, sizes", [(3, [3, 6, 9]), (20, [])])
def test_odd_rows_and_short_tables(spark, tmp_path, step, sizes):
    """Repeated scrapes count once, a listing without an id counts, and one without a price, an area or a batch doesn't."""
    usual = {"batch": "dev", "agency_id": 1, "tipo": "casa", "metros_cubiertos": 40.0, "unidades": "m2", "ambientes": 2, "pisos": 1.0, "pileta": False,
             "edad": 5.0, "listed_at": datetime(2021, 5, 1), "scraped_at": datetime(2021, 5, 2)}
    usable = [{"listing_id": i or None, "precio": 100.0 + i, "area": 50.0 + i, "tipo": "ph" if i % 2 else None} for i in range(13)]
    unusable = [{"listing_id": 20, "area": 9.0}, {"listing_id": 21, "precio": 9.0}, {"listing_id": 22, "precio": 9.0, "area": 9.0, "batch": None}]
    rows = [tuple((usual | r).get(c) for c in HOUSES.names) for r in usable + usable[:5] + unusable]
    spark.createDataFrame(rows, HOUSES).write.parquet(f"{tmp_path}/houses.parquet")
    found = houses.house_learning_curve(spark, str(tmp_path), step=step).orderBy("m").collect()
    assert [(r["m"], r["n_val"]) for r in found] == [(m, 2) for m in sizes]
    assert all(r["train_mse"] == pytest.approx(0, abs=1e-6) for r in found)
