"""Token ids in patched frame-of-reference blocks.

A *segment* holds the ids of some whole documents, one after the other, cut into
blocks of 128.  Each block subtracts its smallest id and packs the rest at the
width that fits 90 % of them; ids that need more bits are outliers and stand in
an exception list with their positions.  Widths, minima and exception counts of all blocks come
first, together with an index of where each block's bits start, so any range of
ids can be read without unpacking what lies before it.

Segments are rows of a Parquet table.  Spark's commit protocol then keeps the
output whole when executors are lost, on any store that Spark can write to.  Rows
of one *shard* come from one range of keys, and shards are numbered in key order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches
from tablelearn.llm.vocabulary import library_encoder, send_file, task_file

BLOCK = 128
#: Share of a block's ids that must fit its width.
FITTING = 0.9
#: Ids after which a segment is closed; only a longer document makes a longer segment.
SEGMENT_IDS = 1 << 16

_HEAD = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: counts, block index, packed bits, exception positions and values."""
    count = -(-len(ids) // BLOCK)
    grid = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    grid[: len(ids)] = ids
    grid = grid.reshape(count, BLOCK)
    head = np.zeros(count, _HEAD)
    head["least"] = grid.min(axis=1, initial=2**32 - 1)
    rest = grid - head["least"][:, None]
    fits = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))] if count else rest[:, 0]
    head["width"] = width = np.frexp(fits.astype(np.float64))[1]
    outlier = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    head["exceptions"] = outlier.sum(axis=1)
    sizes = BLOCK // 8 * width.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    head["start"] = starts
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)[:, :, 32 - int(w) :]
        packed[starts[rows][:, None] + np.arange(BLOCK // 8 * int(w))] = np.packbits(bits.reshape(len(rows), -1), axis=1)
    positions = np.nonzero(outlier)[1].astype(np.uint8)
    return b"".join([np.array([len(ids), len(packed)], "<u8").tobytes(), head.tobytes(), packed.tobytes(), positions.tobytes(), rest[outlier].astype("<u4").tobytes()])


def unpack_ids(body: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``stop``; reads only the blocks that hold them."""
    total, size = (int(x) for x in np.frombuffer(body, "<u8", 2))
    stop = total if stop is None else min(stop, total)
    if first >= stop:
        return np.zeros(0, np.uint32)
    head = np.frombuffer(body, _HEAD, -(-total // BLOCK), 16)
    packed = np.frombuffer(body, np.uint8, size, 16 + head.nbytes)
    before = np.concatenate([[0], np.cumsum(head["exceptions"], dtype=np.int64)])
    positions = np.frombuffer(body, np.uint8, before[-1], 16 + head.nbytes + size)
    values = np.frombuffer(body, "<u4", before[-1], 16 + head.nbytes + size + before[-1])
    low, high = first // BLOCK, -(-stop // BLOCK)
    own = head[low:high]
    out = np.zeros((high - low, BLOCK), np.uint32)
    for w in np.unique(own["width"][own["width"] > 0]):
        rows = np.flatnonzero(own["width"] == w)
        raw = packed[own["start"][rows].astype(np.int64)[:, None] + np.arange(BLOCK // 8 * int(w))]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, 32 - int(w) :] = np.unpackbits(raw, axis=1).reshape(len(rows), BLOCK, int(w))
        out[rows] = np.packbits(bits, axis=2).reshape(len(rows), BLOCK * 4).view(">u4")
    listed = slice(before[low], before[high])
    out[np.repeat(np.arange(high - low), own["exceptions"]), positions[listed]] = values[listed]
    return (out + own["least"][:, None]).reshape(-1)[first - low * BLOCK : stop - low * BLOCK]


def write_token_blocks(df: DataFrame, vocabulary: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending ``key`` order.

    A null or empty text has the end id alone.  Rows that share a key follow each other in the order
    of their texts, null keys come first, and an empty table writes a table without rows.
    ``key`` holds whole numbers.
    """
    spark = df.sparkSession
    name = send_file(spark, vocabulary)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = library_encoder(task_file(vocabulary, name)), TaskContext.get().partitionId()
        keys, ids, size, first, segment = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            arrays = [[shard], [segment], [first], [keys], [[len(x) for x in ids]], [pack_ids(np.concatenate(ids))]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types)], names=["shard", "segment", "first_id", "keys", "sizes", "body"])

        for batch in batches:
            for document, own in zip(batch.column(0), encoder.encode(batch.column(1))):
                keys.append(document.as_py())
                ids.append(np.append(own, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield close()
                    first, segment, keys, ids, size = first + size, segment + 1, [], [], 0
        if ids:
            yield close()

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    map_batches(ordered, run, "shard int, segment long, first_id long, keys array<long>, sizes array<int>, body binary").write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read documents back: ``key``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` of the ids as little-endian 32-bit integers and, with ``with_ids``, ``ids`` themselves."""
    table = spark.read.parquet(path)
    sizes = table.select("shard", F.expr("aggregate(sizes, 0L, (a, x) -> a + x)").alias("n")).groupBy("shard").agg(F.sum("n"))
    starts, total = {}, 0
    for shard, n in sorted(sizes.collect()):  # one row for each shard
        starts[shard], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, keys, sizes, body in zip(*(batch.column(i) for i in range(5))):
                ids, lengths = unpack_ids(body.as_py()), np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(lengths)
                pieces = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                arrays = [
                    pa.array(keys.as_py(), pa.int64()),
                    pa.array(ends - lengths + first.as_py() + starts[shard.as_py()]),
                    pa.array(lengths),
                    pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64()),
                ]
                if with_ids:
                    arrays.append(pa.array([p.astype(np.int64) for p in pieces], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "start", "n_tokens", "ids_crc32", "ids"][: len(arrays)])

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return map_batches(table.select("shard", "first_id", "keys", "sizes", "body"), run, schema)
