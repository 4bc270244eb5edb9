"""Price models per city against NumPy least squares on the same rows."""

import numpy as np

from tablelearn.plans.houses import FEATURES, house_feed_latest, house_prepared_features, house_region_models


def test_region_models(spark, sf01):
    found = {(r.region, r.model): r for r in house_region_models(spark, sf01).collect()}
    assert len(found) == 4
    rows = house_prepared_features(spark, sf01).join(house_feed_latest(spark, sf01).select("listing_id", "lat"), "listing_id")
    rows = rows.select("batch", "lat", "precio", *FEATURES).collect()
    values = np.array([[float(x) for x in r[2:]] for r in rows])
    y, x = values[:, 0], values[:, 1:]
    dev = np.array([r.batch == "dev" for r in rows])
    # the two cities lie on either side of the equator
    side = np.array([0 if r.lat is None else np.sign(r.lat) for r in rows])
    for region, sign in (("capital", -1), ("new_york", 1)):
        test = ~dev & (side == sign)
        rmse = {}
        for model, train in (("shared", dev), ("regional", dev & (side == sign))):
            mean, scale = x[train].mean(0), x[train].std(0)
            scale[scale == 0] = 1
            inputs = np.column_stack([np.ones(len(x)), (x - mean) / scale])
            weights = np.linalg.lstsq(inputs[train], y[train], rcond=1e-9)[0]
            rmse[model] = np.sqrt(np.mean((inputs[test] @ weights - y[test]) ** 2))
            row = found[region, model]
            assert (row.n_train, row.n_test) == (train.sum(), test.sum())
            assert np.isclose(row.rmse, rmse[model], rtol=1e-6)
        assert found[region, min(rmse, key=rmse.get)].is_better != found[region, max(rmse, key=rmse.get)].is_better
