"""Pack documents into training sequences that all show the corpus's mixture of sources.

Every source is a queue of tokens.  Deficit round robin deals the slots of each sequence out to the queues: a
queue gets as many whole slots as it is owed by its share of all tokens, the largest remainders get what is left over, and what a
queue is still owed carries over to the next sequence.  All queues so run dry together.

The slots depend on nothing but the lengths of the queues.  They are dealt to long stretches of sequences first, by the
same rule, and then within a stretch.  A task can thus work out the few stretches that its documents fall into, with the deficits carried
over from all before, and nothing is shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches
from tablelearn.llm.spaced_vocabulary import spaced_encoder
from tablelearn.llm.vocabulary import send_file, task_file
from tablelearn.session import stored

#: Tokens of a sequence, and of the slots that it is dealt out in.  Smaller slots keep every single sequence closer to the mixture and cut documents more often.
LENGTH, SLOT = 1024, 128
#: Slot counts of dealt stretches that a task remembers.
REMEMBERED = 1 << 22


def deal(quotas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Deal slots by deficit round robin, for several groups of windows side by side.

    ``quotas``: slots that each source gets in all (groups, sources).  ``sizes``: slots of every window (windows, groups), which
    add up to the quotas.  Returns how many slots each source got before each window and in the end (windows + 1, groups, sources).
    """
    served = np.zeros((len(sizes) + 1, *quotas.shape), np.int64)
    passed = np.cumsum(sizes, axis=0) / np.maximum(quotas.sum(axis=1), 1)
    for at, size in enumerate(sizes):
        deficit = quotas * passed[at][:, None] - served[at]
        grant = np.maximum(np.floor(deficit), 0).astype(np.int64)
        spare = (size - grant.sum(axis=1))[:, None]
        grant += np.argsort(np.argsort(grant - deficit, axis=1, kind="stable"), axis=1) < spare
        if (spare < 0).any():  # sources that got too much earlier give nothing back, so others wait
            owed = np.where(grant > 0, deficit - grant, np.inf)
            grant -= np.argsort(np.argsort(owed, axis=1, kind="stable"), axis=1) < -spare
        served[at + 1] = served[at] + grant
    return served


class Mixture:
    """Where the tokens of every source's queue go."""

    def __init__(self, tokens: np.ndarray, length: int = LENGTH, slot: int = SLOT):
        """``tokens``: length of every queue.  ``slot`` divides ``length``."""
        self.length, self.slot = length, slot
        slots, own = length // slot, tokens // slot
        spare = own.sum() % slots
        order = np.argsort(-own, kind="stable")
        before = np.cumsum(own[order]) - own[order]
        own[order] -= np.clip(spare - before, 0, own[order])  # the longest queue leaves the slots that fill no sequence
        self.windows = int(own.sum() // slots)
        self.stretch = max(1, math.isqrt(self.windows))
        firsts = np.arange(0, self.windows, self.stretch)
        self.sizes = np.minimum(self.stretch, self.windows - firsts)
        self.served = deal(own[None], self.sizes[:, None] * slots)[:, 0]
        self.full = own * slot
        rest = tokens - self.full
        self.rest = np.cumsum(rest) - rest  # what fills no slot follows behind, one queue after the other
        self.known: dict[int, np.ndarray] = {}

    def _windows(self, stretches: np.ndarray) -> list[np.ndarray]:
        """Slots that the sources got before each window of the given stretches, counted from the stretch's start."""
        new = np.array([k for k in stretches.tolist() if k not in self.known], np.int64)
        if len(new):
            if (len(self.known) + len(new)) * (self.stretch + 1) * len(self.full) > REMEMBERED:
                self.known, new = {}, stretches
            sizes = (np.arange(self.stretch)[:, None] < self.sizes[new]) * (self.length // self.slot)
            dealt = deal(self.served[new + 1] - self.served[new], sizes)
            self.known |= {int(k): dealt[:, i] for i, k in enumerate(new)}
        return [self.known[k] for k in stretches.tolist()]

    def runs(self, source: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The runs of a source's queue that stay together around the spans from ``low`` to ``high``.

        Columns: start of the run in the queue, its sequence, and its offset there.
        """
        starts = self.served[:, source] * self.slot
        inside = low < self.full[source]
        first = np.searchsorted(starts, low[inside], "right") - 1
        last = np.searchsorted(starts, np.minimum(high[inside], self.full[source]), "left") - 1
        marks = np.zeros(len(starts) + 1, np.int64)
        np.add.at(marks, first, 1)
        np.add.at(marks, last + 1, -1)
        stretches = np.flatnonzero(np.cumsum(marks))
        out = []
        for k, served in zip(stretches, self._windows(stretches)):
            grant = np.diff(served, axis=0)
            (window,) = np.nonzero(grant[:, source])
            offset = grant[window, :source].sum(axis=1)
            out.append(np.stack([starts[k] + served[window, source] * self.slot, k * self.stretch + window, offset * self.slot]))
        begin, end = self.rest[source], self.rest[source] + max(int(high.max()) - int(self.full[source]), 0)
        cuts = np.unique(np.concatenate([[begin], np.arange(begin // self.length + 1, -(-end // self.length)) * self.length]))
        out.append(np.stack([self.full[source] + cuts - begin, self.windows + cuts // self.length, cuts % self.length]))
        return np.concatenate(out, axis=1)

    def pieces(self, source: int, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut spans of a source's queue: span, start in it, length, sequence and offset of every piece."""
        high = low + size
        starts, sequence, offset = self.runs(source, low, high)
        first = np.searchsorted(starts, low, "right") - 1
        count = np.searchsorted(starts, high, "left") - first
        span = np.repeat(np.arange(len(low)), count)
        run = np.arange(len(span)) - np.repeat(np.cumsum(count) - count - first, count)
        start = np.maximum(starts[run], low[span])
        end = np.minimum(np.append(starts, np.iinfo(np.int64).max)[run + 1], high[span])
        return span, start - low[span], end - start, sequence[run], offset[run] + start - starts[run]


def queue_documents(df: DataFrame, vocabulary: str, end_id: int, source: str, key: str, text: str) -> DataFrame:
    """Encode every document and put it into its source's queue: ``first`` says how many tokens the source has before it in the same ``shard``."""
    name = send_file(df.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, queued = spaced_encoder(task_file(vocabulary, name)), TaskContext.get().partitionId(), Counter()
        kind = np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32
        for batch in batches:
            at = 0
            for ids, bounds in encoder.encode(batch.column(2), end_id):
                count = len(bounds) - 1
                part, sizes, first = batch.slice(at, count), np.diff(bounds), []
                for own, size in zip(part.column(0).to_pylist(), sizes.tolist()):
                    first.append(queued[own])
                    queued[own] += size
                width = np.dtype(kind).itemsize
                body = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(ids.astype(kind))])
                arrays = [pa.array([shard] * count, pa.int32()), part.column(0), part.column(1), pa.array(first, pa.int64()), pa.array(sizes), body]
                yield pa.RecordBatch.from_arrays(arrays, names=["shard", "source", "key", "first", "n", "ids"])
                at += count

    columns = [F.col(source).cast("string"), F.col(key).cast("long"), F.col(text)]
    return map_batches(df.select(*columns), run, "shard int, source string, key long, first long, n long, ids binary")


def pack_documents(df: DataFrame, vocabulary: str, end_id: int, length: int = LENGTH, slot: int = SLOT, with_ids: bool = False,
                   source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents and pack their ids, each document's followed by ``end_id``, into sequences of ``length``.

    A row for each piece of a document: ``key``, ``start`` in the document, ``length``, ``ids_crc32`` of the ids as little-endian
    32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and the ``ids`` themselves with ``with_ids``.
    Only the last sequence can have room left.  Documents of a source follow each other as they lie in the table.

    A null or empty text has the end id alone; rows without a source are a queue of their own; repeated rows are all
    packed; an empty table gives no pieces.  Other columns are not read.  Sources are few: the state kept for them is sized by their number.
    """
    queued = stored(queue_documents(df, vocabulary, end_id, source, key, text), "queues")
    shards = queued.groupBy("shard", "source").agg(F.sum("n").alias("n"))
    totals = sorted(shards.groupBy("source").agg(F.sum("n")).collect(), key=lambda r: (r[0] is not None, r[0]))
    spark = df.sparkSession
    number = spark.createDataFrame([(r[0], k) for k, r in enumerate(totals)], "source string, queue int")
    before = F.sum("n").over(Window.partitionBy("source").orderBy("shard")) - F.col("n")
    places = shards.withColumn("before", before).join(number.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    # once they are written, Spark knows how few they are and can join them without a shuffle of the ids
    places = stored(places.select(F.col("shard").alias("part"), "name", "queue", "before"), "queue-places")
    placed = queued.join(places, (F.col("shard") == F.col("part")) & F.col("source").eqNullSafe(F.col("name")))
    mixture = spark.sparkContext.broadcast(Mixture(np.array([r[1] for r in totals], np.int64), length, slot))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, place, size = (batch.column(k).to_numpy() for k in range(3))
            bodies = batch.column(4)
            for own in np.unique(queue):
                rows = np.flatnonzero(queue == own)
                span, start, count, sequence, offset = mixture.value.pieces(int(own), place[rows], size[rows])
                ids, row = [], -1
                for r, a, n in zip(rows[span].tolist(), start.tolist(), count.tolist()):
                    if r != row:
                        row, body = r, bodies[r].as_buffer()
                        whole = np.frombuffer(body, f"<u{body.size // int(size[r])}").astype("<u4")
                    ids.append(whole[a : a + n])
                taken = pa.array(rows[span])
                arrays = [batch.column(3).take(taken), pa.array(start), pa.array(count), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                          batch.column(2).take(taken), pa.array(sequence), pa.array(offset)]
                if with_ids:
                    arrays.append(pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(arrays, names=[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][: len(arrays)])

    schema = f"`{key}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<long>" * with_ids
    return map_batches(placed.select("queue", F.col("before") + F.col("first"), "n", "key", "ids"), run, schema)
