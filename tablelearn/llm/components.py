"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import stored


@contextmanager
def bloom_filters(spark: SparkSession) -> Iterator[None]:
    """Let Spark sift the larger side of a join by a Bloom filter of the other side at any size.

    Rows without a partner then stay out of the shuffle.  The other side needs a filter with a comparison.
    Spark bounds the size of the Bloom filter.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t", "maxNumItems": "8000000", "expectedNumItems": "8000000"}
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(prefix + name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``, 64-bit integers) with their component.

    Returns ``node`` and ``component``, the smallest node that can be reached.  Large-star and
    small-star steps alternate until nothing changes; each keeps components as they are and at
    least halves the longest paths.  Every step groups by node only to find a minimum and then joins it back, so
    that a node with very many neighbours is never gathered in one place.  Loops and repeated edges
    do no harm; an empty table gives no nodes.
    """
    low_high = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(edges.select(*low_high(F.col("a"), F.col("b"))).where("a <> b").distinct(), "edges")
    before = None
    while True:
        # large star: neighbours above a node move to the smallest node around it
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: a node and its smaller neighbours move to the smallest of them
        edges = stored(edges, "large-star")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(moved.distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_if(F.col("a") <= F.col("b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
