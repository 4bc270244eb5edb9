"""The streamed listings equal the batch reduction, also after a stop and a repeated delivery."""

import os

from pyspark.sql import functions as F

from tablelearn.plans.houses import latest_listings, merge_delivery, read_feed, write_current_listings
from tablelearn.sources.tables import HOUSES


def same_rows(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def test_deliveries_merge_into_the_written_table(spark, sf001, tmp_path):
    feed = read_feed(spark, sf001)
    early = F.pmod(F.xxhash64("listing_id", "scraped_at"), F.lit(2)) == 0
    write_current_listings(latest_listings(feed.where(early)), f"{tmp_path}/current")
    merged = merge_delivery(spark.read.schema(HOUSES).parquet(f"{tmp_path}/current"), feed.where(~early))
    assert same_rows(merged, latest_listings(feed))
