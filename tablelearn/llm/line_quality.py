"""Quality of texts from their lines, by a linear-chain conditional random field.

Every line with a word is good or bad.  What a line looks like and what its two neighbours look like
speak for one or the other, and neighbouring lines depend on each other.  The chance of each
line to be good, given the whole text, comes from a forward and a backward pass;
weighted by the lines' lengths, these chances make the quality of the text.

Training takes the label of a text as the label of all its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import Piece, find_words, map_batches, mix, running, span_hashes, text_pieces

#: Labelled texts that a model is fitted on, at most.
FITTED_TEXTS = 4000
STEPS, RATE, PENALTY = 200, 0.1, 1e-3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "mark": b"!",
    "bar": b"|",
    "symbol": b"#*$%&<>~^=+@\\/_{}[]",
    "quote": b"\"'()-",
}
_IS = np.zeros((len(_CLASSES) + 1, 256), dtype=bool)
for _row, _letters in zip(_IS, _CLASSES.values()):
    _row[list(_letters)] = True
_IS[-1, 128:] = True
OWN_FEATURES = len(_IS) + 7


@dataclass
class Lines:
    """Lines with a word: a row of features for each, their lengths in bytes, and which belong to which text."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def line_features(piece: Piece) -> Lines:
    """Features of every line and its neighbours; a text without words has one empty line of size 0."""
    data, words = piece.data, find_words(piece)
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(piece.offsets[:-1][np.diff(piece.offsets) > 0], breaks + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    first, stop = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    filled = stop > first
    begins, ends, first, stop = begins[filled], ends[filled], first[filled], stop[filled]
    text_of = np.searchsorted(piece.offsets, begins, "right") - 1

    n, size = (stop - first).astype(float), (words.ends[stop - 1] - words.starts[first]).astype(float) if len(first) else np.zeros(0)
    columns = [np.diff(running(row[data])[np.stack([begins, ends])], axis=0)[0] / np.maximum(size, 1) for row in _IS]
    lengths = running(words.ends - words.starts)
    short = running(words.ends - words.starts <= 3)
    each = span_hashes(data, words.starts, words.ends)
    again = running(np.append(False, each[1:] == each[:-1])[: len(each)])
    hashes = span_hashes(data, words.starts[first], words.ends[stop - 1]) ^ mix(text_of.astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    _, seen, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    columns += [np.log1p(n), np.log1p((lengths[stop] - lengths[first]) / np.maximum(n, 1)), (short[stop] - short[first]) / np.maximum(n, 1)]
    columns += [(again[stop] - again[np.minimum(first + 1, stop)]) / np.maximum(n, 1)]
    columns += [_IS[2, data[words.ends[stop - 1] - 1]] if len(first) else np.zeros(0), copies[seen] > 1 if len(first) else np.zeros(0), np.ones(len(first))]

    counts = np.bincount(text_of, minlength=piece.rows)
    rows = np.zeros((int(np.maximum(counts, 1).sum()), OWN_FEATURES))
    offsets = np.concatenate([[0], np.cumsum(np.maximum(counts, 1))])
    weights = np.zeros(len(rows))
    at = np.arange(len(first)) + (offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]))[text_of] if piece.rows else first
    rows[at] = np.stack(columns, axis=1)
    weights[at] = size
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    return Lines(np.concatenate([rows, before, after], axis=1), weights, offsets)


def _steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every place in a text the lines there, over all texts, and the lines before them."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    firsts, longest = offsets[:-1][order], counts[order]
    for k in range(1, int(longest.max(initial=0))):
        own = firsts[: np.searchsorted(-longest, -k, "left")] + k
        yield own, own - 1


@dataclass
class LineModel:
    """Weights of the features, and of each pair of neighbouring states (bad-bad, bad-good, good-bad, good-good)."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    prior: float

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each line to be good, given the whole text; and for each line but the last of a text the
        chances of the four states that it and the next one can have."""
        own = (lines.features - self.center) / self.scale @ self.weights[1:] + self.weights[0]
        (bb, bg), (gb, gg) = self.pairs.reshape(2, 2)
        forward, backward = own.copy(), np.zeros_like(own)
        steps = list(_steps(lines.offsets))
        for now, last in steps:
            forward[now] += np.logaddexp(forward[last] + gg, bg) - np.logaddexp(forward[last] + gb, bb)
        for now, last in reversed(steps):
            rest = own[now] + backward[now]
            backward[last] = np.logaddexp(gg + rest, gb) - np.logaddexp(bg + rest, bb)
        inner = np.ones(len(own), dtype=bool)
        inner[lines.offsets[1:] - 1] = False
        last = np.flatnonzero(inner)
        rest = own[last + 1] + backward[last + 1]
        states = np.stack([np.full(len(last), bb), bg + rest, forward[last] + gb, forward[last] + gg + rest], axis=1)
        states = np.exp(states - states.max(axis=1, keepdims=True, initial=-np.inf))
        return forward + backward, states / states.sum(axis=1, keepdims=True)

    def score(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean chance of the lines of each text to be good; 0 for a text without words."""
        if not self.weights.any():
            return np.full(len(lines.offsets) - 1, self.prior)
        good = 1 / (1 + np.exp(-np.clip(self.marginals(lines)[0], -500, 500)))
        total = np.add.reduceat(lines.sizes, lines.offsets[:-1])
        return np.clip(np.add.reduceat(good * lines.sizes, lines.offsets[:-1]) / np.maximum(total, 1), 0, 1)


def fit_lines(lines: Lines, labels: np.ndarray) -> LineModel:
    """Fit a model by gradient steps on the likelihood of the texts' labels, a mean over texts.

    Without texts of both labels the model gives every text the share of label 1, or 0.5 if there are none.
    """
    width = lines.features.shape[1]
    model = LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros(4), float(labels.mean()) if len(labels) else 0.5)
    if len(np.unique(labels)) < 2:
        return model
    model.center, model.scale = lines.features.mean(axis=0), np.maximum(lines.features.std(axis=0), 1e-2)
    counts = np.diff(lines.offsets)
    truth, share = np.repeat(labels, counts), np.repeat(1 / counts, counts) / len(labels)
    inputs = np.concatenate([np.ones((len(truth), 1)), (lines.features - model.center) / model.scale], axis=1)
    inner = np.ones(len(truth), dtype=bool)
    inner[lines.offsets[1:] - 1] = False
    states = np.eye(4)[3 * truth[inner].astype(int)]
    moments = np.zeros((2, width + 5))
    for step in range(1, STEPS + 1):
        odds, chances = model.marginals(lines)
        slope = inputs.T @ ((truth - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))) * share)
        both = ((states - chances) * share[inner][:, None]).sum(axis=0)
        slope = np.concatenate([slope, both]) - PENALTY * np.concatenate([[0], model.weights[1:], model.pairs])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.weights, model.pairs = model.weights + move[:-4], model.pairs + move[-4:]
    return model


def fit_quality(df: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most: int = FITTED_TEXTS) -> LineModel:
    """Fit a model on texts with a label of 0 or 1.

    ``most`` bounds how many labelled keys are used; a hash of the key picks them.  Keys without a
    text count as empty texts, repeated ones once for each repetition; other labels are left out.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), "label").limit(most)
    rows = df.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key).select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                lines = line_features(piece)
                cut = lambda x, dtype: [x[a:b].astype(dtype).tobytes() for a, b in zip(lines.offsets[:-1], lines.offsets[1:])]
                arrays = [batch.column(0).slice(piece.first, piece.rows), pa.array(cut(lines.features, np.float32), pa.binary()), pa.array(cut(lines.sizes, np.float32), pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["label", "features", "sizes"])

    found = sorted(map(tuple, map_batches(rows, run, "label int, features binary, sizes binary").collect()))
    sizes = [np.frombuffer(s, np.float32) for _, _, s in found]
    features = np.frombuffer(b"".join(f for _, f, _ in found), np.float32).reshape(-1, 3 * OWN_FEATURES).astype(float)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sizes], dtype=np.int64)]).astype(np.int64)
    return fit_lines(Lines(features, np.concatenate([*sizes, []]), offsets), np.array([x[0] for x in found], float))


def score_quality(df: DataFrame, model: LineModel, score: str = "score", text: str = "text") -> DataFrame:
    """Add the quality of each text, from 0 to 1, to all rows and columns.

    Null texts and texts without words score 0.  An existing column named ``score`` is replaced.
    """
    kept = df.drop(score)
    place = kept.columns.index(text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + f", `{score}` double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(line_features(piece)) for piece in text_pieces(batch.column(place))]
            column = pa.array(np.concatenate([*found, []]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, score])

    return map_batches(kept, run, schema)
