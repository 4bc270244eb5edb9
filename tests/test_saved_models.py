"""Saved price models score new rows as the jobs that fitted them do."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.scaling import align_columns
from tablelearn.plans import houses


def test_absent_columns_are_zero_and_extra_ones_dropped(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, b double, other double")
    out = align_columns(df, ["a", "b"], keep=["id"])
    assert out.columns == ["id", "a", "b"] and tuple(out.first()) == (1, 0.0, 2.0)


def test_saved_price_model(spark, sf001, tmp_path):
    latest = houses.house_feed_latest(spark, sf001)
    prep = houses.HousePrep.fit(latest)
    model = houses.PriceModel.fit(prep.transform(latest).where("batch = 'dev'"))
    houses.save_price_model(spark, prep, model, f"{tmp_path}/m")
    scored = houses.estimate_prices(latest, *houses.load_price_model(spark, f"{tmp_path}/m"))
    both = houses.house_price_predictions(spark, sf001).join(scored.withColumnRenamed("predicted", "again"), "listing_id").toPandas()
    assert len(both) > 100 and np.allclose(both["predicted"], both["again"])
    unpriced = houses.house_unpriced_estimates(spark, sf001)
    assert unpriced.count() == latest.where("precio is null or precio = 0").count()
    assert unpriced.join(both_ids(spark, both), "listing_id").isEmpty()


def both_ids(spark, frame):
    return spark.createDataFrame([(int(i),) for i in frame["listing_id"]], "listing_id bigint")


def test_backtest_equals_least_squares_on_known_rows(spark, sf001):
    rows = {r["year"]: r for r in houses.house_price_backtest(spark, sf001).collect()}
    year = max(rows)
    feed = houses.read_feed(spark, sf001)
    known = houses.latest_listings(feed.where(F.col("scraped_at") < F.lit(f"{year}-01-01").cast("timestamp")))
    types = sorted(r[0] for r in known.select("tipo").distinct().collect() if r[0] is not None)[1:]
    prep = houses.HousePrep(known.where(houses.has_price()).agg(F.avg("edad")).first()[0], {f"t{i}": t for i, t in enumerate(types)})
    new = houses.latest_listings(feed).where(F.year("listed_at") == year).join(known, "listing_id", "left_anti")
    (X, y), (Z, t) = [(d[prep.features].to_numpy(float), d["precio"].to_numpy()) for d in (prep.transform(k).toPandas() for k in (known, new))]
    assert (rows[year]["n_train"], rows[year]["n_test"]) == (len(X), len(Z))
    mean, sd = X.mean(0), X.std(0, ddof=1)
    sd[sd == 0] = 1
    one = lambda A: np.hstack([np.ones((len(A), 1)), (A - mean) / sd])
    miss = one(Z) @ np.linalg.lstsq(one(X), y, rcond=None)[0] - t
    assert rows[year]["mae"] == pytest.approx(np.abs(miss).mean(), rel=1e-6)


def test_type_guess_covers_listings_without_type(spark, sf001):
    guess = houses.house_type_guess(spark, sf001).toPandas()
    latest = houses.house_feed_latest(spark, sf001)
    kinds = latest.where("batch = 'dev' and tipo is not null").select("tipo").distinct().count()
    assert len(guess) == latest.where("tipo is null").count() > 0
    known = guess.dropna()
    assert len(known) and (known["confidence"] >= 1 / kinds - 1e-12).all() and (known["confidence"] <= 1 + 1e-12).all()
