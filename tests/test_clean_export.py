"""The clean export splits its rows once and keeps every usable listing, whatever else the feed holds."""

from datetime import datetime

import pytest

from tablelearn.plans import houses
from tablelearn.sources.tables import HOUSES


def _feed(spark, folder, rows):
    """A feed whose listings differ only in the given columns."""
    usual = {"batch": "dev", "agency_id": 1, "precio": 100.0, "tipo": "casa", "area": 50.0, "metros_cubiertos": 40.0, "unidades": "m2", "ambientes": 2,
             "pisos": 1.0, "pileta": False, "edad": 5.0, "listed_at": datetime(2021, 5, 1), "scraped_at": datetime(2021, 5, 2)}
    spark.createDataFrame([tuple((usual | r).get(c) for c in HOUSES.names) for r in rows], HOUSES).write.parquet(f"{folder}/houses.parquet")
    return str(folder)


def test_both_copies_read_rows_that_were_split_once(spark, sf001, monkeypatch):
    plans, write = [], houses.write_csv
    monkeypatch.setattr(houses, "write_csv", lambda df, *to: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *to))
    houses.house_clean_export(spark, sf001)
    assert len(plans) == 2
    for plan in plans:
        steps, kept, _ = plan.partition("InMemoryRelation")
        assert kept and "Window" not in steps


def test_odd_rows(spark, tmp_path, monkeypatch):
    paths, write = [], houses.write_csv
    monkeypatch.setattr(houses, "write_csv", lambda df, path, by: paths.append(path) or write(df, path, by))
    usable = [{"listing_id": i, "precio": 100.0 + i, "area": 50.0 + i} for i in range(10)] + [{"listing_id": None, "tipo": None, "pisos": None, "edad": None}]
    unusable = [{"listing_id": 20, "precio": None}, {"listing_id": 21, "precio": 0.0}, {"listing_id": 22, "area": None}, {"listing_id": 23, "batch": None}, {"listing_id": 24, "batch": "test"}]
    found = houses.house_clean_export(spark, _feed(spark, tmp_path, usable + usable[:4] + unusable)).collect()
    assert {r["listing_id"]: r["precio"] for r in found} == {r["listing_id"]: r.get("precio", 100.0) for r in usable}
    assert len(found) == 11 and [r["split"] for r in found].count("validation") == 2
    scaled = houses.read_export(spark, paths[1]).collect()
    assert {(r["listing_id"], r["split"], r["precio"]) for r in scaled} == {(r["listing_id"], r["split"], r["precio"]) for r in found}
    assert sum(r["area_m2"] for r in scaled if r["split"] == "train") == pytest.approx(0, abs=1e-9)


def test_feed_without_rows(spark, tmp_path):
    assert houses.house_clean_export(spark, _feed(spark, tmp_path, [{"listing_id": 1, "precio": None}])).collect() == []
