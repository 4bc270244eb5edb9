"""Repetition coverage: how much of a text stands inside repeated runs of words and repeated lines.

Rolling 64-bit hashes stand for words, runs of words and lines, so all texts of a
batch are compared at once in NumPy.  A run or line counts as repeated from its
second occurrence on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import Piece, find_words, map_batches, mix, running, span_hashes, text_pieces, window_hashes

#: Largest share of a text's word characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in repeated lines.
LINE_CHARS_LIMIT = 0.20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one anywhere, and which have an equal one before them."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return shared, later


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``width`` words that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0


def measure(piece: Piece) -> dict[str, np.ndarray]:
    """Counts and repetition shares of every text of a piece."""
    data, offsets, words = piece.data, piece.offsets, find_words(piece)
    n = len(words.starts)
    text_of = np.repeat(np.arange(piece.rows, dtype=np.uint64), np.diff(words.offsets))
    salt = mix(text_of + np.uint64(1))
    chars = running((data & 0xC0) != 0x80)
    sizes = chars[words.ends] - chars[words.starts]
    per_text = lambda flags: np.diff(running(flags)[words.offsets])
    total = per_text(sizes)
    out = {"n_words": np.diff(words.offsets), "word_chars": total, "n_symbols": piece.counts(_SYMBOL[data])}
    share = lambda covered: per_text(np.where(covered, sizes, 0)) / np.maximum(total, 1)

    hashes = span_hashes(data, words.starts, words.ends)
    starts = np.flatnonzero(text_of[4:] == text_of[: max(0, n - 4)])
    runs = window_hashes(hashes, 5)[starts] ^ salt[starts]
    for width, limit in RUN_LIMITS.items():
        if width > 5:  # only a repeated run can begin a longer repeated one
            starts = starts[shared]
            starts = starts[starts + width <= n]
            starts = starts[text_of[starts] == text_of[starts + width - 1]]
            runs = window_hashes(hashes, width)[starts] ^ salt[starts] if len(starts) else starts.astype(np.uint64)
        shared, later = _repeated(runs)
        if width == 5:
            out["n_repeat_words"] = per_text(_covered(starts[shared], width, n))
        out[f"share_runs_{width}"] = share(_covered(starts[later], width, n)) if later.any() else np.zeros(piece.rows)

    ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    begins = np.concatenate([[0], ends[:-1]])
    begins += (begins < len(data)) & (data[np.minimum(begins, len(data) - 1)] == 10) if len(data) else 0
    begins = np.minimum(begins, ends)
    first = np.searchsorted(words.starts, begins)
    stop = np.searchsorted(words.starts, ends)
    filled = stop > first
    begins, ends, first, stop = begins[filled], ends[filled], first[filled], stop[filled]
    _, later = _repeated(span_hashes(data, begins, ends) ^ salt[first])
    out["n_dup_lines"] = np.bincount(text_of[first[later]].astype(np.int64), minlength=piece.rows)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, first[later], 1)
    np.add.at(steps, stop[later], -1)
    out["share_line_chars"] = share(np.cumsum(steps[:-1]) > 0)
    return out


SHARES = [*(f"share_runs_{w}" for w in RUN_LIMITS), "share_line_chars"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repetition_coverage(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every text and judge it.

    Returns ``key``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words inside 5-word runs that occur twice or more), the shares of
    word characters in repeated runs and lines, and ``repetitive``: whether any share is over
    its limit.  A null or empty text has zeros throughout and isn't repetitive.  Repeated rows give
    repeated results; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                found = measure(piece)
                arrays = [batch.column(0).slice(piece.first, piece.rows)]
                arrays += [pa.array(found[c].astype(np.int64)) for c in COUNTS] + [pa.array(found[c].astype(np.float64)) for c in SHARES]
                yield pa.RecordBatch.from_arrays(arrays, names=[key, *COUNTS, *SHARES])

    schema = f"`{key}` {dict(df.dtypes)[key]}, " + ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])
    over = F.col("share_line_chars") > LINE_CHARS_LIMIT
    for width, limit in RUN_LIMITS.items():
        over = over | (F.col(f"share_runs_{width}") > limit)
    return map_batches(df.select(F.col(key), F.col(text)), run, schema).withColumn("repetitive", over)
