"""Keyed randomness that does not depend on partitioning.

Every random choice (splits, folds, draws, noise) is a function of a seed,
a salt naming the purpose and the row's key, so reruns on any cluster
layout give the same answer.  ``hash_bits`` is the first 13 hex digits of
``md5('seed:salt:key')`` as a 52-bit integer; DuckDB computes the same
value with ``('0x' || substr(md5(s), 1, 13))::bigint``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2**52)
TWO_53 = float(2**53)


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def hash_text(seed: int, salt, *keys) -> Column:
    """The string ``seed:salt:key...`` that is hashed; ``salt`` may be a Column."""
    parts = [F.lit(str(seed)), salt if isinstance(salt, Column) else F.lit(str(salt))]
    parts += [_as_col(k).cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def hash_bits(seed: int, salt, *keys) -> Column:
    """A 52-bit non-negative integer hash of (seed, salt, keys)."""
    return F.conv(F.substring(F.md5(hash_text(seed, salt, *keys)), 1, 13), 16, 10).cast("long")


def uniform(seed: int, salt, *keys) -> Column:
    """A double uniform on (0, 1) fixed by (seed, salt, keys)."""
    return (hash_bits(seed, salt, *keys).cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def fast_uniform(seed: int, *parts) -> Column:
    """A cheaper uniform on (0, 1) from ``xxhash64`` for per-element noise (not reproducible in DuckDB)."""
    h = F.xxhash64(F.lit(seed), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def box_muller(u1: Column, u2: Column) -> Column:
    """A standard normal draw from two independent uniforms on (0, 1)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def duckdb_hash_bits(seed: int, salt: str, key_sql: str) -> str:
    """The DuckDB SQL expression equal to :func:`hash_bits` for a key expression."""
    return f"('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
