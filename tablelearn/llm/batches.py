"""NumPy views of the text column of an Arrow batch: bytes, words and rolling hashes.

A batch is walked in pieces of whole texts, so that the arrays of one piece stay
small however many rows a batch holds; only a single text longer than the piece
size makes a longer piece.  Words are maximal runs of bytes other than the six
ASCII white-space bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablelearn.session import ship_package

#: Bytes of text that are worked on at once.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW_VALUE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Piece:
    """Some consecutive texts of a batch: their bytes, and where each text starts and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        return np.diff(running(flags)[self.offsets])


@dataclass
class Words:
    """The words of a piece; ``offsets`` says which words belong to which text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def running(values: np.ndarray) -> np.ndarray:
    """Running totals with a leading 0."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of whole texts; a null text counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, ends, body = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, "right")) - 1)
        yield Piece(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def find_words(piece: Piece, between: np.ndarray = _SPACE) -> Words:
    """Where the words of every text of the piece start and end; ``between`` flags the bytes that stand between words."""
    data, offsets = piece.data, piece.offsets
    space = between[data]
    filled = np.diff(offsets) > 0
    before = np.ones(len(data), dtype=bool)
    before[1:] = space[:-1]
    before[offsets[:-1][filled]] = True
    after = np.ones(len(data), dtype=bool)
    after[:-1] = space[1:]
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit rolling hashes of byte spans; equal bytes give equal hashes wherever they lie."""
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring items, by the index of their first item."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out += hashes[k : k + count] * _WINDOW_VALUE[k]
    return mix(out)


def short_hash(hashes: np.ndarray) -> int:
    """Hash of a whole sequence of items that is shorter than a window."""
    return int(mix((hashes * _WINDOW_VALUE[32 : 32 + len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))[0])


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
