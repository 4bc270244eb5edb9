"""Agency premiums against one large regression with a column for every agency."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.plans import houses


def test_premiums_equal_a_regression_with_agency_columns(spark, sf001):
    found = houses.house_agency_premium(spark, sf001).toPandas().set_index("agency_id").sort_index()
    rows = houses.located_features(spark, sf001).where("batch = 'dev' AND precio > 0 AND region IS NOT NULL").withColumn("ny", (F.col("region") == "new_york").cast("double"))
    rows = rows.select("agency_id", "precio", *[F.col(c).cast("double") for c in houses.FEATURES], "ny").toPandas()
    x = rows[[*houses.FEATURES, "ny"]].to_numpy()
    sd = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1)
    agencies, own = np.unique(rows.agency_id, return_inverse=True)
    indicator = np.eye(len(agencies))[own]
    y = np.log(rows.precio.to_numpy())
    within = lambda v: v - indicator @ (np.linalg.pinv(indicator) @ v)
    slopes = np.linalg.lstsq(within(z), within(y), rcond=1e-6)[0]
    intercepts = np.linalg.pinv(indicator) @ (y - z @ slopes)
    expected = 100 * (np.exp(intercepts - intercepts[own].mean()) - 1)
    assert found.index.tolist() == agencies.tolist() and found.n.tolist() == np.bincount(own).tolist()
    assert found.premium_pct.to_numpy() == pytest.approx(expected, rel=1e-5, abs=1e-5)
