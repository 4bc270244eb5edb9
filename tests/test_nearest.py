"""Nearest rows and comparable listings against a comparison of all pairs."""

import numpy as np
import pytest
from tablelearn.plans import houses


def all_pairs(subjects, candidates, most, reach):
    """Keys of the nearest candidates of each subject; rows are (key, x, y, kind)."""
    found = {}
    for key, x, y, kind in subjects:
        near = [((x - a) ** 2 + (y - b) ** 2, other) for other, a, b, k in candidates
                if None not in (x, y, a, b, k) and k == kind and abs(x - a) < reach and abs(y - b) < reach]
        found[key] = [other for _, other in sorted(near)[:most]]
    return found


def test_comparables_equal_all_pairs(spark, sf001):
    found = {r.listing_id: r for r in houses.house_comparables(spark, sf001).collect()}
    places = houses.current_listings(spark, sf001).where("tipo IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").select("listing_id", "tipo", "lat", "lon")
    rows = houses.house_prepared_features(spark, sf001).join(places, "listing_id").collect()
    split = {b: [(r.listing_id, r.lat, r.lon, (r.tipo, r.ambientes)) for r in rows if r.batch == b] for b in ("dev", "test")}
    expected = all_pairs(split["test"], split["dev"], 5, 0.05)
    assert {k: r.comparables for k, r in found.items()} == expected and any(expected.values())
    by_id = {r.listing_id: r for r in rows}
    model = {r.listing_id: r.predicted for r in houses.house_price_predictions(spark, sf001).collect()}
    for key, row in found.items():
        rates = [by_id[k].precio / by_id[k].area_m2 for k in row.comparables]
        assert row.estimate == (pytest.approx(np.median(rates) * by_id[key].area_m2) if rates else None)
        assert row.precio == by_id[key].precio and row.model_price == pytest.approx(model[key])
