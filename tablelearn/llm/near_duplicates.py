"""Near-duplicate texts by HyperMinHash sketches, banding and exact checks.

Texts are sets of five-word shingles.  Exact copies of a set are one *class* and
go on as one row.  Each bucket of a sketch holds the smallest hash of the set
under the bucket's own permutation, kept as its count of leading zeros and ten
bits of mantissa.  Four buckets make a band; two sets that share a band meet.

Sets that meet aren't paired with each other but with one *leader* of their band,
the set that shares the most bands with others, so that a large group of
copies gives as many pairs as members.  Pairs whose sketches can't belong to similar
sets are left out, the rest are checked on the whole sets.  What this can leave open is a link between
two followers of a leader that are still in different components.  Only those groups are then compared
inside tasks, in blocks of bounded size, so no link is lost to the choice of leaders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import Piece, find_words, map_batches, mix, short_hash, span_hashes, text_pieces, window_hashes
from tablelearn.llm.components import bloom_filters, connected_components
from tablelearn.session import stored

SHINGLE_WORDS = 5
BANDS, BAND_BUCKETS = 20, 4
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA_BITS = 10
#: Chance that two unrelated buckets agree: they share the exponent with chance 1/3 and then the mantissa.
COLLISION = 1 / 3 / 2**MANTISSA_BITS
#: Standard deviations by which an estimate may fall short before a pair is dropped unchecked.
SLACK_DEVIATIONS = 6
#: Shingles in one block of a group that is compared inside a task.
BLOCK_SHINGLES = 400_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 2**31, BUCKETS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BUCKETS, dtype=np.uint32)


def shingle_sets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, one text after the other, and where each text's begin."""
    piece = Piece(piece.first, _LOWER[piece.data], piece.offsets)
    words = find_words(piece)
    hashes = span_hashes(piece.data, words.starts, words.ends)
    sizes = np.diff(words.offsets)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    parts = []
    for first, size in zip(words.offsets[:-1].tolist(), sizes.tolist()):
        if size >= SHINGLE_WORDS:
            own = windows[first : first + size - SHINGLE_WORDS + 1]
            own.sort()
        elif size:
            own = np.array([short_hash(hashes[first : first + size])], np.uint64)
        else:
            own = windows[:0]
        parts.append(own)
    counts = np.array([len(p) for p in parts])
    everything = np.concatenate(parts) if parts else windows[:0]
    keep = np.ones(len(everything), dtype=bool)
    keep[1:] = everything[1:] != everything[:-1]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    keep[offsets[:-1][counts > 0]] = True
    return everything[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sketches of the sets that begin at ``starts``: a 16-bit register for each of the buckets."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), BUCKETS), np.uint32)
    for k in range(BUCKETS):
        least[:, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], starts)
    bits = (least.astype(np.float64) + 0.5).view(np.uint64)  # its exponent is 31 less the leading zeros
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1022 << MANTISSA_BITS)).astype(np.uint16)


def sketch_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``n_shingles``, two 64-bit sums that stand for the whole set, and ``bands``: four registers in each number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                shingles, offsets = shingle_sets(piece)
                sizes = np.diff(offsets)
                rows = np.flatnonzero(sizes)
                sums, bands = np.zeros((2, piece.rows), np.uint64), np.zeros((piece.rows, BANDS), np.uint64)
                if len(rows):
                    starts = offsets[:-1][rows]
                    sums[0, rows] = np.add.reduceat(shingles, starts)
                    sums[1, rows] = np.add.reduceat(mix(shingles), starts)
                    bands[rows] = registers(shingles, starts).view(np.uint64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, piece.rows * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.reshape(-1).view(np.int64)))
                arrays = [batch.column(0).slice(piece.first, piece.rows), pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), lists]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "n_shingles", "sum_a", "sum_b", "bands"])

    return map_batches(df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")), run, "doc long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def _sets(df: DataFrame) -> DataFrame:
    """``doc`` and its whole set, ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                shingles, offsets = shingle_sets(piece)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, piece.rows), lists], names=["doc", "shingles"])

    return map_batches(df, run, "doc long, shingles array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs of a class (``doc``) and a leader that it shares a band with."""
    spread = classes.select("doc", F.posexplode("bands").alias("band", "value"))
    shared = spread.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(spread.join(shared, ["band", "value"]), "bands")
    ties = members.groupBy("doc").agg(F.sum("size").alias("ties"))
    members = members.join(ties, "doc")
    leaders = members.groupBy("band", "value").agg(F.max(F.struct("ties", -F.col("doc"))).alias("top"))
    leaders = leaders.select("band", "value", (-F.col("top.col2")).alias("leader"))
    return members.join(leaders, ["band", "value"]).where("doc <> leader").select("doc", "leader").distinct()


def _links_within(similarity: float):
    """Compares two blocks of a leader's followers; returns enough links to join what belongs together."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc", "side"])
        left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
        sizes = right["shingles"].map(len).to_numpy()
        values = np.concatenate(right["shingles"].to_list()) if len(right) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(right)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        docs, parts = right["doc"].to_numpy(), right["component"].to_numpy()
        found = []
        for doc, part, own in zip(left["doc"], left["component"], left["shingles"]):
            low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            count = high - low
            hits = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            both = np.bincount(owner[hits], minlength=len(right))
            linked = np.flatnonzero((both >= similarity * (len(own) + sizes - both) - 1e-9) & (parts != part))
            _, one = np.unique(parts[linked], return_index=True)
            found += [(doc, docs[k]) for k in linked[one]]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return compare


def near_duplicates(df: DataFrame, similarity: float = 0.85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets have at least the given Jaccard similarity, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of fewer than
    five words is one shingle.  ``key`` holds distinct 64-bit integers.  Returns ``key``, ``n_shingles``,
    ``component_id`` (the smallest key that can be reached) and ``kept``, true for that one text of
    each group.  A null text and one without words have no shingles and stay alone; an empty table gives an
    empty result; columns other than ``key`` and ``text`` are not read.

    A pair at the threshold itself shares no band, and so stays unseen, with a chance of about
    ``(1 - similarity ** 4) ** 20``: 4e-7 at 0.85.
    """
    sketches = stored(sketch_texts(df, key, text), "sketches")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    first = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("first"))
    member = stored(sketches.select("doc", *same_set).join(first, same_set, "left").select("doc", "n_shingles", F.coalesce("first", "doc").alias("first")), "classes")
    classes = sketches.join(member.where("n_shingles > 0 AND doc = first").select("doc"), "doc", "left_semi")
    stars = stored(_candidates(classes), "stars")

    small = sketches.select("doc", "bands")
    spots = F.expr("aggregate(zip_with(bands, leader_bands, (x, y) -> x ^ y), 0, (n, z) -> n " + "".join(f"+ int(shiftright(z, {16 * k}) & 65535L = 0)" for k in range(BAND_BUCKETS)) + ")")
    likely = similarity - SLACK_DEVIATIONS * (similarity * (1 - similarity) / BUCKETS) ** 0.5
    estimate = (spots / BUCKETS - COLLISION) / (1 - COLLISION)
    pairs = stars.join(small, "doc").join(small.select(F.col("doc").alias("leader"), F.col("bands").alias("leader_bands")), "leader")
    pairs = stored(pairs.where(estimate >= likely).select("doc", "leader"), "likely")

    needed = stored(stars.select("doc").union(stars.select("leader")).groupBy("doc").agg(F.count("*").alias("uses")), "needed")
    texts = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    with bloom_filters(df.sparkSession):
        sets = stored(_sets(texts.join(needed.where("uses > 0"), "doc", "left_semi")), "sets")
    both = F.size(F.array_intersect("shingles", "leader_shingles"))
    linked = (
        pairs.join(sets, "doc")
        .join(sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
        .where(both >= similarity * (F.size("shingles") + F.size("leader_shingles") - both) - 1e-9)
        .select(F.col("doc").alias("a"), F.col("leader").alias("b"))
    )
    linked = stored(linked, "links")
    parts = stored(connected_components(linked), "components")

    followers = stars.join(parts.withColumnRenamed("node", "doc"), "doc", "left").select("leader", "doc", F.coalesce("component", "doc").alias("component"))
    open_groups = followers.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("leader")
    rows = followers.join(open_groups, "leader").join(sets, "doc")
    weight = rows.groupBy("leader").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    rows = rows.join(weight, "leader").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    sides = F.expr(
        "transform(sequence(0, blocks - 1), k -> struct(least(k, block) AS low, greatest(k, block) AS high, int(k < block) AS side))"
    )
    spread = rows.select("leader", "doc", "component", "shingles", "block", F.explode(sides).alias("at"))
    again = spread.where("at.low = at.high").withColumn("at", F.struct(F.col("at.low").alias("low"), F.col("at.high").alias("high"), F.lit(1).alias("side")))
    blocks = spread.union(again).select("leader", F.col("at.low").alias("low"), F.col("at.high").alias("high"), F.col("at.side").alias("side"), "doc", "component", "shingles")
    more = blocks.groupBy("leader", "low", "high").applyInPandas(_links_within(similarity), "a long, b long")
    more = stored(more, "more-links")
    if not more.isEmpty():
        parts = connected_components(linked.union(more))

    groups = member.join(parts.withColumnRenamed("node", "first"), "first", "left").select("doc", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return groups.select(F.col("doc").alias(key), "n_shingles", "component_id", (F.col("doc") == F.col("component_id")).alias("kept"))
