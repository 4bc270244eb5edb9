"""Exact-size class rebalancing by keyed random draws.

Every draw is a function of (seed, purpose, draw number), and rows are
matched to draws by an equi-join on their exact rank inside their class, so
sizes are exact and results do not depend on partitioning.  Draw numbers
come from the rows of the larger class itself, so no row count ever has to
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keys import uniform
from tablelearn.operators.ranking import add_rank

# The minority side of a draw join is broadcast when it has at most this many
# rows; few minority rows would otherwise make every draw hit a handful of keys.
BROADCAST_ROWS = 200_000


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class (a dict sized by the number of classes)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def minority_majority(sizes: dict):
    """(minority, majority) classes of a two-class table; on a tie the smaller label is the minority."""
    items = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    return items[0][0], items[-1][0]


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every minority row plus exactly n_min distinct majority rows drawn without replacement."""
    sizes = class_sizes(df, label)
    if len(sizes) < 2:
        return df
    mino, majo = minority_majority(sizes)
    n_min = sizes[mino]
    if sizes[mino] == sizes[majo]:
        return df
    ranked = add_rank(df.where(F.col(label) == majo), key, seed, "undersample", rank_col="_r")
    return df.where(F.col(label) == mino).unionByName(ranked.where(F.col("_r") < n_min).drop("_r"))


def oversample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every majority row (``draw`` NULL) plus n_max minority rows drawn with replacement (``draw`` 0..n_max-1).

    The original minority rows are replaced by the draws.
    """
    sizes = class_sizes(df, label)
    mino, majo = minority_majority(sizes)
    n_min = sizes[mino]
    major = df.where(F.col(label) == majo)
    minor = add_rank(df.where(F.col(label) == mino), key, seed, "minority", rank_col="_pick")
    draws = add_rank(major.select(key), key, seed, "draws", rank_col="draw").select(
        "draw", F.floor(uniform(seed, "oversample", F.col("draw")) * n_min).cast("long").alias("_pick"))
    drawn = draws.join(_maybe_broadcast(minor, n_min), "_pick", "inner").drop("_pick")
    return major.withColumn("draw", F.lit(None).cast("long")).unionByName(drawn)


def interpolate_minority(df: DataFrame, key: str, label: str, features, seed: int = 42) -> DataFrame:
    """n_max - n_min synthetic minority rows x_i + g (x_j - x_i) for random minority rows i, j and g in [0, 1).

    Output: synthetic_id, left_id, right_id, g, the features and the label.
    """
    sizes = class_sizes(df, label)
    mino, majo = minority_majority(sizes)
    n_min, n_max = sizes[mino], sizes[majo]
    deficit = n_max - n_min
    cols = [key, *features]
    minor = add_rank(df.where(F.col(label) == mino).select(*cols), key, seed, "minority", rank_col="_pick")
    ids = add_rank(df.where(F.col(label) == majo).select(key), key, seed, "synthetic", rank_col="synthetic_id")
    ids = ids.where(F.col("synthetic_id") < deficit).select(
        "synthetic_id",
        F.floor(uniform(seed, "left", F.col("synthetic_id")) * n_min).cast("long").alias("_li"),
        F.floor(uniform(seed, "right", F.col("synthetic_id")) * n_min).cast("long").alias("_ri"),
        (uniform(seed, "gap", F.col("synthetic_id")) - F.lit(0.5 / 2**52)).alias("g"))
    left = minor.select(F.col("_pick").alias("_li"), F.col(key).alias("left_id"), *[F.col(f).alias(f"_l_{f}") for f in features])
    right = minor.select(F.col("_pick").alias("_ri"), F.col(key).alias("right_id"), *[F.col(f).alias(f"_r_{f}") for f in features])
    j = ids.join(_maybe_broadcast(left, n_min), "_li", "inner").join(_maybe_broadcast(right, n_min), "_ri", "inner")
    return j.select("synthetic_id", "left_id", "right_id", "g",
                    *[(F.col(f"_l_{f}") + F.col("g") * (F.col(f"_r_{f}") - F.col(f"_l_{f}"))).alias(f) for f in features],
                    F.lit(mino).cast("int").alias(label))


def prior_weights(df: DataFrame, label: str) -> DataFrame:
    """weight = pi_major / pi_minor for minority rows, 1 otherwise (all 1 when shares are equal)."""
    sizes = class_sizes(df, label)
    mino, majo = minority_majority(sizes)
    ratio = 1.0 if sizes[mino] == sizes[majo] else sizes[majo] / sizes[mino]
    return df.withColumn("weight", F.when(F.col(label) == mino, F.lit(ratio)).otherwise(F.lit(1.0)))
