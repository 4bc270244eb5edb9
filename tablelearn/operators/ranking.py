"""Exact, partition-independent random orders, splits, folds and prefixes.

A row's place in a seeded random order is its rank by ``(hash_bits(seed,
salt, key), key)``.  Ranks are exact and 0-based, and are computed without a
single-partition sort: rows are cut into order-preserving buckets by the top
bits of the hash (uniform, so buckets are balanced whatever the key
distribution), each bucket is counted, the small table of bucket offsets
(at most ``2**bits`` rows per group) is broadcast, and a window partitioned by
bucket numbers the rows inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_bits

DEFAULT_BITS = 16


def add_order_hash(df: DataFrame, key: str, seed: int, salt, out: str = "_h", extra_keys=()) -> DataFrame:
    """Add the 52-bit order hash of each row's key."""
    return df.withColumn(out, hash_bits(seed, salt, *extra_keys, key))


def add_rank(df: DataFrame, key: str, seed: int = 42, salt="order", by: list[str] | None = None,
             rank_col: str = "rank", total_col: str | None = None, bits: int = DEFAULT_BITS,
             hash_keys=()) -> DataFrame:
    """Add the exact 0-based rank of each row in the seeded random order, within groups ``by``.

    ``total_col``, when given, receives the row count of the row's group.
    ``hash_keys`` are extra columns mixed into the hash (for example an epoch
    number, so every epoch gets a fresh order).
    """
    by = list(by or [])
    h = "_rank_h"
    b = "_rank_b"
    d = df.withColumn(h, hash_bits(seed, salt, *hash_keys, key)).withColumn(b, F.shiftright(F.col(h), 52 - bits))
    counts = d.groupBy(*by, b).agg(F.count(F.lit(1)).alias("_rank_n"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = counts.withColumn(
        "_rank_off", F.coalesce(F.sum("_rank_n").over(grp.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_rank_n").over(grp))
    offsets = offsets.drop("_rank_n")
    within = Window.partitionBy(*by, b).orderBy(h, key)
    out = (
        d.join(F.broadcast(offsets), on=[*by, b], how="inner")
        .withColumn(rank_col, F.col("_rank_off") + F.row_number().over(within) - 1)
        .drop(h, b, "_rank_off")
    )
    return out


def split_label(rank: Column, n: Column, fraction: float, first: str, rest: str) -> Column:
    """``first`` for the first floor(fraction * n) ranks, else ``rest``."""
    return F.when(rank < F.floor(n * F.lit(fraction)), F.lit(first)).otherwise(F.lit(rest))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42, salt="split",
                  first: str = "validation", rest: str = "train", split_col: str = "split",
                  by: list[str] | None = None, keep_rank: bool = False) -> DataFrame:
    """Exactly floor(fraction * n) rows labelled ``first``, the rest ``rest``; not stratified."""
    r = add_rank(df, key, seed, salt, by=by, rank_col="_split_rank", total_col="_split_n")
    r = r.withColumn(split_col, split_label(F.col("_split_rank"), F.col("_split_n"), fraction, first, rest))
    if keep_rank:
        return r.withColumnRenamed("_split_rank", "rank").withColumnRenamed("_split_n", "n_total")
    return r.drop("_split_rank", "_split_n")


def three_way_split(df: DataFrame, key: str, test_fraction: float = 0.2, val_fraction: float = 0.25,
                    seed: int = 42, salt="split3", split_col: str = "split") -> DataFrame:
    """floor(test_fraction n) rows 'test', then floor(val_fraction m) of the remaining m 'validation', rest 'train'.

    Also keeps ``train_rank``: the position of a train row among train rows in
    the same random order (NULL for other rows), and ``n_train``.
    """
    r = add_rank(df, key, seed, salt, rank_col="_r", total_col="_n")
    n_test = F.floor(F.col("_n") * F.lit(test_fraction))
    n_val = F.floor((F.col("_n") - n_test) * F.lit(val_fraction))
    r = r.withColumn(
        split_col,
        F.when(F.col("_r") < n_test, F.lit("test"))
        .when(F.col("_r") < n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train")),
    )
    r = r.withColumn("train_rank", F.when(F.col(split_col) == "train", F.col("_r") - n_test - n_val))
    r = r.withColumn("n_train", (F.col("_n") - n_test - n_val).cast("long"))
    return r.drop("_r", "_n")


def fold_of(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based rank when n rows are cut into k contiguous folds, the first n mod k one row larger."""
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    boundary = rem * (q + 1)
    return F.when(rank < boundary, F.floor(rank / (q + 1))).otherwise(rem + F.floor((rank - boundary) / q)).cast("int")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, salt="folds", fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of k contiguous folds of a seeded random order."""
    r = add_rank(df, key, seed, salt, rank_col="_r", total_col="_n")
    return r.withColumn(fold_col, fold_of(F.col("_r"), F.col("_n"), k)).drop("_r", "_n")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42, salt="sample") -> DataFrame:
    """Exactly n distinct rows (all if fewer), uniformly without replacement under a seed.

    A top-n by the order hash: each partition keeps its n best rows and only
    those reach the final merge.
    """
    h = "_sample_h"
    return df.withColumn(h, hash_bits(seed, salt, key)).orderBy(h, key).limit(n).drop(h)


def shuffle_batches(df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = 42, salt="batches",
                    epoch_col: str = "epoch", batch_col: str = "batch") -> DataFrame:
    """One row per (epoch, row): a fresh seeded order per epoch cut into batches of ``batch_size``."""
    e = df.withColumn(epoch_col, F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    r = add_rank(e, key, seed, salt, by=[epoch_col], rank_col="_r", hash_keys=[F.col(epoch_col)])
    return r.withColumn(batch_col, F.floor(F.col("_r") / F.lit(batch_size)).cast("int")).drop("_r")
