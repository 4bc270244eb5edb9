"""Vocabulary files on executors, ways from texts to words, and the ``tokenizers`` library behind them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Longest word, in characters, whose tokens a worker remembers.
REMEMBERED_CHARS = 40
#: Words in each of the two generations of remembered ones.
REMEMBERED_WORDS = 200_000
#: Chunks of neighbouring texts whose ids are put together at once.
CHUNKS_TOGETHER = 200_000

#: Characters that the library splits off a word together, and the first letter beyond the Latin ones that have one form each.
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LATIN_END = "\u0250"


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*plain}))}


class RecentTokens(dict):
    """Encoded words, in two generations so that the store stays bounded."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
            if len(word) > REMEMBERED_CHARS:
                return ids
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Empty the store, so that an idle worker doesn't hold its memory."""
        self.clear()
        self.older = {}


def encode_texts(column: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> Iterator[np.ndarray]:
    """Token ids of every whole text of a string column; a null text has none.

    No token of a word vocabulary reaches across white space, so ``encode`` gets each
    different chunk between ASCII white space once for the whole column, and returns its ids as bytes of unsigned 32-bit numbers.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words, ends = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    ends = ends - ends[0]
    bodies = encode(words.dictionary.to_pylist())
    ids, chosen = np.frombuffer(b"".join(bodies), np.uint32), words.indices.to_numpy()
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies)) // 4
    starts = np.cumsum(sizes) - sizes
    text = 0
    while text < len(column):  # some texts at a time, since the positions take more room than the ids
        stop = max(text + 1, int(np.searchsorted(ends, ends[text] + CHUNKS_TOGETHER, "right")) - 1)
        own = chosen[ends[text] : ends[stop]]
        size = sizes[own]
        total = np.concatenate([[0], np.cumsum(size)])
        found = ids[np.repeat(starts[own] - total[:-1], size) + np.arange(total[-1])]
        cuts = total[ends[text : stop + 1] - ends[text]].tolist()
        yield from (found[low:high] for low, high in zip(cuts, cuts[1:]))
        text = stop


class LibraryEncoder:
    """The ``tokenizers`` library for lower-case, byte-level vocabularies that drop white space and mark word ends.

    Most chunks are a Latin word and the punctuation after it.  The library encodes those two apart from each
    other, so it gets each of them once, in the form in which they reach its model, and all other chunks as they are.
    """

    MARK = "\x1f"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for model in (self.whole, self.plain):
            model.no_truncation()
            model.no_padding()
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.whole.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.letters = {b: ord(c) for b, c in byte_alphabet().items()}
        (self.mark,) = self._ids(self.whole, self.MARK)

    @staticmethod
    def _ids(model, text: str) -> np.ndarray:
        return np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of lower-case words that the model takes whole."""
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            ids = self._ids(self.plain, " ".join(w if w.isascii() else w.encode().decode("latin-1").translate(self.letters) for w in part))
            body, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), strict=True):
                yield word, body[start:end]
                start = end

    def _chunks(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of chunks of any form."""
        marked = [chunk for chunk in chunks if self.MARK in chunk]
        yield from ((chunk, self._ids(self.whole, chunk).tobytes()) for chunk in marked)
        chunks = [chunk for chunk in chunks if self.MARK not in chunk]
        for at in range(0, len(chunks), 1000):
            part = chunks[at : at + 1000]
            ids = self._ids(self.whole, f" {self.MARK} ".join(part))
            ends = [*(4 * np.flatnonzero(ids == self.mark)).tolist(), 4 * len(ids)]
            body, start = ids.tobytes(), 0
            for chunk, end in zip(part, ends, strict=True):
                yield chunk, body[start:end]
                start = end + 4

    def _encode(self, chunks: list[str]) -> list[bytes]:
        parts, rest = [], []
        for chunk in chunks:
            low = chunk.lower()
            word = low.rstrip(_PUNCTUATION)
            if word and not (word.isalpha() and max(word) < _LATIN_END):
                rest.append(chunk)
                word, low = chunk, chunk
            parts.append((word, low[len(word) :]))
        other = dict(self._chunks(rest))
        known = {"": b""} | dict(self._words(list({x for part in parts for x in part if x}.difference(other)))) | other
        return [known[word] + known[tail] for word, tail in parts]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of every whole text of a string column; a null text has none."""
        return encode_texts(column, self._encode)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """The library's encoder for a vocabulary file, read once per process."""
    return LibraryEncoder(path)


def send_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file of the driver to all executors; returns the name it has there."""
    name = os.path.basename(path)
    if name not in {f.rsplit("/", 1)[-1] for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name


def task_file(path: str, name: str) -> str:
    """A vocabulary file inside a task: the path itself if it is there too, or else the copy sent along."""
    return path if os.path.exists(path) else SparkFiles.get(name)
