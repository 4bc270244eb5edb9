"""Jobs that pass over the current listings several times reduce the feed to them once."""

import pytest

from tablelearn.plans import houses


@pytest.mark.parametrize("job", [houses.house_unpriced_estimates, houses.house_price_backtest, houses.house_comparables])
def test_the_feed_is_reduced_once(spark, sf001, monkeypatch, job):
    names, stored = [], houses.stored
    monkeypatch.setattr(houses, "stored", lambda df, name: names.append(name) or stored(df, name))
    assert job(spark, sf001).columns
    assert names.count("current-listings") == 1
