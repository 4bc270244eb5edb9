"""Find benchmark items inside documents, also where a few letters differ.

Texts are compared without case, punctuation and white-space runs.  The CGK random
walk reads a window letter by letter and stays on each letter for a random number of steps, so
that two windows a small edit distance apart give walks that differ in few places.
Locality-sensitive hashing samples some of those places: windows whose samples agree meet.
Each repetition has its own walk and sample.  Items and documents give a window at every word, so a leaked item of many words is
met many times over.  Every
meeting is checked by the exact edit distance between the item and the text around
the window.

An item shorter than a window is too short to tell an edited copy from chance.  It is its own window, and only verbatim copies of it count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import Piece, find_words, map_batches, mix, span_hashes, text_pieces, window_hashes

#: Largest edit distance of a leak, as a share of the item's letters.
EDITS = 0.2
#: Letters of an item that a window's walk can reach.
WINDOW = 40
#: Steps of the walk that are sampled in each repetition, after how many of them windows are sifted, and steps in all.
SAMPLES, HALFWAY, STEPS = 14, 8, 56
REPETITIONS = 6
#: Bits of a half-way key that the filter of a repetition tells apart.
FILTER_BITS = 22
#: Letters of benchmark items that are held in memory at once; more items take more passes over the documents.
BLOCK_LETTERS = 4_000_000

_rng = np.random.default_rng(77)
#: For each repetition, step and letter: whether the walk moves on.
_MOVES = _rng.integers(0, 2, (REPETITIONS, STEPS, 256), dtype=np.int32)
_SAMPLED = np.stack([np.sort(_rng.choice(STEPS, SAMPLES, replace=False)) for _ in range(REPETITIONS)])

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def plain_text(piece: Piece) -> Piece:
    """The texts as bytes in lower case, with one space for everything between words."""
    raw, data = piece.data, _PLAIN[piece.data]
    capital = np.zeros(len(data), dtype=bool)  # accented Latin capitals
    capital[1:] = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
    data[capital] += 32
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    total = np.concatenate([[0], np.cumsum(keep)])
    return Piece(piece.first, data[keep], total[piece.offsets])


def window_keys(data: np.ndarray, starts: np.ndarray, repetition: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places of the walks from ``starts``, as one number each, and which windows they are of.

    With ``wanted``, a filter of half-way keys, windows leave as soon as no wanted key can come of them.
    """
    at, rows, value = starts.astype(np.int32), np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    sampled = set(_SAMPLED[repetition].tolist())
    taken = 0
    for step in range(_SAMPLED[repetition][-1] + 1):
        letters = data.take(at)
        if step in sampled:
            value = (value + letters) * np.uint64(0x9E3779B97F4A7C15)
            taken += 1
            if taken == HALFWAY:
                if wanted is None:
                    half = value
                else:
                    stay = wanted[value >> np.uint64(64 - FILTER_BITS)]
                    at, rows, value, letters = at[stay], rows[stay], value[stay], letters[stay]
        at += _MOVES[repetition, step].take(letters)
    return (mix(value), rows) if wanted is not None else (mix(value), half)


def _word_runs(text: bytes, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of a plain text."""
    data = np.frombuffer(text, np.uint8)
    words = find_words(Piece(0, data, np.array([0, len(data)])))
    return window_hashes(span_hashes(data, words.starts, words.ends), width)


@dataclass
class Benchmark:
    """Some benchmark items, with the keys of their windows for every repetition."""

    ids: list[int]
    texts: list[str]
    keys: list[np.ndarray]
    places: list[np.ndarray]
    halves: list[np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Benchmark:
        """Items as :func:`plain_text` writes them.  ``short`` has hashes of those under WINDOW letters, by their number of words."""
        data = np.frombuffer((" ".join(texts) + " " * (WINDOW + STEPS)).encode(), np.uint8)
        sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
        ends = np.cumsum(sizes)
        words = find_words(Piece(0, data, np.array([0, len(data)]))).starts
        item = np.searchsorted(ends, words, "right")
        short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        small = np.flatnonzero(sizes <= WINDOW)
        for width in np.unique([texts[k].count(" ") + 1 for k in small]).tolist():
            own = np.array([k for k in small if texts[k].count(" ") + 1 == width])
            hashes = np.array([_word_runs(texts[k].encode(), width)[0] for k in own])
            short[width] = np.sort(hashes), own[np.argsort(hashes)]
        fits = words + WINDOW < ends[item]
        words, item = words[fits], item[fits]
        places = np.stack([item, words - (ends - sizes)[item]], axis=1)
        self = cls(ids, texts, [], [], [], short)
        for repetition in range(REPETITIONS):
            keys, half = window_keys(data, words, repetition)
            order = np.argsort(keys)
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[half >> np.uint64(64 - FILTER_BITS)] = True
            self.keys.append(keys[order])
            self.places.append(places[order])
            self.halves.append(np.packbits(seen))
        return self


def edit_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text``, by bit-parallel dynamic programming."""
    size, masks = len(item), {}
    for k, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << k
    full, last = (1 << size) - 1, 1 << size - 1
    rises, falls, distance, best = full, 0, size, size  # where a column goes up and down by one
    for letter in text:
        match = masks.get(letter, 0)
        level = (((match & rises) + rises) ^ rises) | match
        across_up, across_down = falls | ~(level | rises) & full, rises & level
        distance += bool(across_up & last) - bool(across_down & last)
        best = min(best, distance)
        across_up, across_down = across_up << 1 & full, across_down << 1 & full
        match |= falls
        rises, falls = across_down | ~(match | across_up) & full, across_up & match
    return best


def _verbatim(piece: Piece, items: Benchmark) -> Iterator[tuple[int, int, int]]:
    """Short items that stand in the plain texts of a piece word for word."""
    if not items.short:
        return
    words = find_words(piece)
    hashes, row = span_hashes(piece.data, words.starts, words.ends), np.repeat(np.arange(piece.rows), np.diff(words.offsets))
    for width, (own, item) in items.short.items():
        runs = window_hashes(hashes, width)
        low, high = np.searchsorted(own, runs, "left"), np.searchsorted(own, runs, "right")
        (at,) = np.nonzero((high > low) & (row[: len(runs)] == row[width - 1 :]))
        met = {(int(row[k]), int(item[i])): k for k in at.tolist() for i in range(low[k], high[k])}
        yield from ((r, i, 0) for (r, i), k in met.items() if piece.data[words.starts[k] : words.ends[k + width - 1]].tobytes() == items.texts[i].encode())


def _search(piece: Piece, items: Benchmark, halves: list[np.ndarray], edits: float) -> Iterator[tuple[int, int, int]]:
    """Leaks in a piece: row, place of the item in ``items``, edit distance."""
    piece = plain_text(piece)
    yield from _verbatim(piece, items)
    data = np.concatenate([piece.data, np.full(STEPS + 1, 32, np.uint8)])
    starts = find_words(piece).starts
    met = []
    for repetition in range(REPETITIONS):
        keys, rows = window_keys(data, starts, repetition, halves[repetition])
        own = items.keys[repetition]
        low, high = np.searchsorted(own, keys, "left"), np.searchsorted(own, keys, "right")
        count = high - low
        window = np.repeat(rows, count)
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        item, offset = items.places[repetition][hit].T
        met.append(np.stack([np.searchsorted(piece.offsets, starts[window], "right") - 1, item, starts[window] - offset], axis=1))
    done: dict[tuple[int, int], tuple[int, int]] = {}
    for row, item, begin in np.unique(np.concatenate(met), axis=0).tolist():
        text = items.texts[item]
        most = int(edits * len(text))
        best, covered = done.get((row, item), (most + 1, -1))
        slack = int(edits * len(text.encode())) + 4
        if best == 0 or begin + slack // 2 < covered:
            continue
        start, end = max(begin - 2 * slack, piece.offsets[row]), min(begin + len(text.encode()) + 2 * slack, piece.offsets[row + 1])
        found = edit_distance(text, data[start:end].tobytes().decode("utf-8", "ignore"))
        done[row, item] = min(best, found), begin + slack
    for (row, item), (best, _) in done.items():
        if best <= int(edits * len(items.texts[item])):
            yield row, item, best


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Benchmark]:
    """All items that have words, in blocks of bounded size."""
    ids, texts, letters = [], [], 0
    for row in benchmark.select(F.col(item).cast("long"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        (piece,) = text_pieces(pa.array([row[1]]))
        plain = plain_text(piece).data.tobytes().decode().strip()
        if plain:
            ids.append(row[0])
            texts.append(plain)
            letters += len(plain)
        if letters >= BLOCK_LETTERS:
            yield Benchmark.of(ids, texts)
            ids, texts, letters = [], [], 0
    if ids:
        yield Benchmark.of(ids, texts)


def find_leaks(df: DataFrame, benchmark: DataFrame, edits: float = EDITS, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items that stand in documents: a row of ``key``, ``item`` and ``n_edits`` for each.

    ``n_edits`` is at most ``edits`` times the item's letters.  Null texts and items without letters or digits match
    nothing; items given twice are reported twice; repeated documents give repeated rows; without documents,
    items or leaks the result is empty.  Other columns are not read.
    """
    schema = f"`{key}` {dict(df.dtypes)[key]}, `{item}` long, n_edits int"
    texts = df.select(F.col(key), F.col(text))
    found = df.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item, item_text):
        shared = df.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            halves = [np.unpackbits(h).view(bool) for h in items.halves]
            for batch in batches:
                for piece in text_pieces(batch.column(1)):
                    leaks = list(_search(piece, items, halves, edits))
                    rows = pa.array([piece.first + r for r, _, _ in leaks], pa.int64())
                    arrays = [batch.column(0).take(rows), pa.array([items.ids[i] for _, i, _ in leaks], pa.int64()), pa.array([n for _, _, n in leaks], pa.int32())]
                    yield pa.RecordBatch.from_arrays(arrays, names=[key, item, "n_edits"])

        found = found.union(map_batches(texts, run, schema))
    return found
