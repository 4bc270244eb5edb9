"""Rank all documents for many queries at once.

A document's score for a query is a sum over the query's terms, and queries share terms.  Sets of terms that
several queries have in common are mined first: in every round, neighbouring terms that occur together in two
queries or more become a node of their own, whose sum is worked out once for each document and used by all queries and nodes above it.

Documents are read once, into a table of the query terms they hold.  Statistics and scores come from that table.
Each task keeps the best documents of every query only, so few rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import Piece, find_words, map_batches, running, span_hashes, text_pieces
from tablelearn.session import stored

#: Letters of queries that are held in memory at once; more queries take more passes over the documents.
BLOCK_LETTERS = 4_000_000
#: Sums that a task holds at once, over nodes and documents.
CELLS = 1 << 21
#: Groups in which the best documents of all tasks are sifted before they meet.
SIFTERS = 64

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_KEY = -(2**63)


def term_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a piece, and the bounds of each text's terms among them.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z equal a to z.
    """
    words = find_words(piece, _BETWEEN)
    return span_hashes(_LOWER[piece.data], words.starts, words.ends), words.offsets


@dataclass
class SharedSums:
    """Sums over terms for many queries.  Nodes up to ``terms`` are terms; each level adds nodes that are sums of
    two earlier ones; a query is the sum of its run of ``nodes``."""

    terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray

    @classmethod
    def mine(cls, terms: np.ndarray, owners: np.ndarray, count: int) -> SharedSums:
        """``terms`` of all queries, numbered below ``count``, and the query that each belongs to, in ascending order."""
        common = np.bincount(terms, minlength=count)
        order = np.lexsort((terms, -common[terms], owners))  # terms of many queries become neighbours
        nodes, owners, levels, size = terms[order].astype(np.int64), owners[order], [], count
        while len(nodes) > 1:
            pairs, pair = np.unique(nodes[:-1] * size + nodes[1:], return_inverse=True)
            inside = owners[:-1] == owners[1:]
            uses = np.bincount(pair[inside], minlength=len(pairs))
            strength = np.where(inside & (uses[pair] > 1), uses[pair] * len(pairs) + pair, -1)
            around = np.concatenate([[-1], strength, [-1]])
            taken = (strength >= 0) & (strength > around[:-2]) & (strength >= around[2:])
            shared = np.flatnonzero(np.bincount(pair[taken], minlength=len(pairs)) > 1)
            if not len(shared):
                break
            number = np.full(len(pairs), -1)
            number[shared] = size + np.arange(len(shared))
            at = np.flatnonzero(taken & (number[pair] >= 0))
            levels.append((pairs[shared] // size, pairs[shared] % size))
            nodes[at] = number[pair[at]]
            nodes, owners, size = np.delete(nodes, at + 1), np.delete(owners, at + 1), size + len(shared)
        return cls(count, levels, nodes, np.flatnonzero(np.diff(owners, prepend=-1)))

    @property
    def size(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    def evaluate(self, values: np.ndarray) -> np.ndarray:
        """A row of sums for every query; ``values`` has a row for every node, of which those of terms are filled in."""
        at = self.terms
        for left, right in self.levels:
            np.add(values[left], values[right], out=values[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(values[self.nodes], self.starts, axis=0)


@dataclass
class Queries:
    """A block of queries: the ids of those that have terms, all their terms as sorted hashes, and their shared sums."""

    ids: list[int | None]
    hashes: np.ndarray
    sums: SharedSums

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> Queries:
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for piece in text_pieces(pa.array(texts, pa.string())):
            found, bounds = term_hashes(piece)
            hashes.append(found)
            owners.append(np.repeat(piece.first + np.arange(piece.rows), np.diff(bounds)))
        distinct, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        filled, owners = np.unique(np.concatenate(owners), return_inverse=True)
        return cls([ids[k] for k in filled], distinct, SharedSums.mine(terms, owners, len(distinct)))


def _blocks(queries: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """All queries, in blocks of bounded size."""
    ids, texts, letters = [], [], 0
    for row in queries.select(F.col(item).cast("long"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        letters += len(row[1])
        if letters >= BLOCK_LETTERS:
            yield Queries.of(ids, texts)
            ids, texts, letters = [], [], 0
    if ids:
        yield Queries.of(ids, texts)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def count_terms(df: DataFrame, hashes: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, the number of all terms of the text, and which of the given terms it has how often."""
    shared = df.sparkSession.sparkContext.broadcast(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                found, bounds = term_hashes(piece)
                place = np.searchsorted(wanted, found)
                known = wanted[np.minimum(place, len(wanted) - 1)] == found
                row = np.repeat(np.arange(piece.rows), np.diff(bounds))[known]
                cell, uses = np.unique(row * len(wanted) + place[known], return_counts=True)
                ends = running(np.bincount(cell // len(wanted), minlength=piece.rows))
                arrays = [batch.column(0).slice(piece.first, piece.rows), pa.array(np.diff(bounds)), _lists(cell % len(wanted), ends), _lists(uses, ends)]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "n_terms", "terms", "uses"])

    return map_batches(df.select(F.col(key).cast("long"), F.col(text)), run, "key long, n_terms long, terms array<int>, uses array<int>")


def term_weights(counted: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the weight of each of the ``terms`` by how few documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(terms, np.int64)
        for batch in batches:
            having += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        (found,) = np.nonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(having[found])], names=["term", "documents"])

    documents, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    having = map_batches(counted.select("terms"), run, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    weights = np.zeros(terms, np.int64)
    for term, n in having.collect():  # one row for each query term
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    return documents, length, weights


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` columns (query, key, score) of every query: highest scores first, equal ones by key."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    first = np.flatnonzero(np.diff(rows[0], prepend=-1))
    rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(first, append=rows.shape[1]))
    return rows[:, rank < top]


def _score_block(queries: Queries, weights: np.ndarray, documents: int, length: int, batch: pa.RecordBatch) -> np.ndarray:
    """Scores of some documents, a row for every query.  All arithmetic is on whole numbers."""
    sizes = batch.column(2).value_lengths().to_numpy()
    size = np.array([25 + 75 * n * documents // max(length, 1) for n in batch.column(1).to_pylist()], np.int64)  # per cent of the mean, smoothed
    terms, uses = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
    rows = np.repeat(np.arange(batch.num_rows), sizes)
    values = np.zeros((queries.sums.size, batch.num_rows), np.int64)
    values[terms, rows] = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 8 * size[rows]))
    return queries.sums.evaluate(values)


def _search(df: DataFrame, queries: Queries, top: int, key: str, text: str) -> DataFrame:
    counted = stored(count_terms(df, queries.hashes, key, text), "query-terms")
    documents, length, weights = term_weights(counted, len(queries.hashes))
    shared = df.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best, least = np.zeros((3, 0), np.int64), np.ones(len(queries.ids), np.int64)
        together = max(1, CELLS // queries.sums.size)
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                part = batch.slice(at, together)
                keys = part.column(0).fill_null(_NO_KEY).to_numpy()
                scores = _score_block(queries, weights, documents, length, part)
                query, row = np.nonzero(scores >= least[:, None])
                if len(query):
                    best = _best(np.concatenate([best, np.stack([query, keys[row], scores[query, row]])], axis=1), top)
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                    least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query", "key", "score"])

    found = map_batches(counted, run, "query long, key long, score long")
    order = [F.desc("score"), F.asc("key")]
    sifted = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", F.pmod(F.hash("key"), F.lit(SIFTERS))).orderBy(*order))).where(F.col("rank") <= top)
    return sifted.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)


def ranked_search(df: DataFrame, queries: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents of every query: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Equal scores rank by ascending ``key``, a null key first; scores of 0 are left out.  Keys and items are whole
    numbers.  Repeated documents rank one after the other, and a query given twice is answered twice.  Null texts and texts without
    terms have no matches; without documents or queries the result is empty.  Other columns are not read.  Terms are compared by 64-bit hashes.
    """
    spark = df.sparkSession
    schema = f"`{item}` long, rank int, `{key}` long, score long"
    out = spark.createDataFrame([], schema)
    for block in _blocks(queries, item, item_text):
        if not block.ids:
            continue
        names = spark.createDataFrame(list(enumerate(block.ids)), "query long, item long")
        found = _search(df, block, top, key, text).join(F.broadcast(names), "query")  # a row for each query of the block
        out = out.union(found.select("item", "rank", F.nullif("key", F.lit(_NO_KEY)), "score"))
    return out
