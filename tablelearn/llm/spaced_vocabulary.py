"""The ``tokenizers`` library for byte-level vocabularies whose tokens hold the space before a word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelearn.llm.batches import running
from tablelearn.llm.vocabulary import CHUNKS_TOGETHER, byte_alphabet

#: A space at either end of a text or next to other white space, or to a letter that could count as such.
_LOOSE = r"^ | $| [\t-\r\x{1c}-\x{20}\x{85}\p{Z}\p{C}]|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}\p{C}] "


def gather(ids: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the chosen words, one word after the other, and their sizes; ``ids`` holds those of all words, ``sizes`` how many each has."""
    size = sizes[chosen]
    shift = (np.cumsum(sizes) - sizes)[chosen] - running(size)[:-1]
    return ids[np.repeat(shift, size) + np.arange(size.sum())], size


class SpacedEncoder:
    """No token reaches across a single space between two words, so each different word of a batch is encoded once,
    together with the space before it, and words of the batch before not at all.  Texts with loose spaces are encoded whole."""

    def __init__(self, path: str):
        """``path``: a JSON file of the ``tokenizers`` library."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        vocabulary, space = self.model.get_vocab(), byte_alphabet()[32]
        self.size = max(vocabulary.values()) + 1
        self.spaced = np.zeros(self.size, dtype=bool)
        self.spaced[[i for t, i in vocabulary.items() if t.startswith(space)]] = True
        self.last = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words with a space before each, and how many ids each of them has."""
        earlier, ids, sizes = self.last
        place = pc.index_in(words.cast(earlier.type), earlier)
        new = place.is_null().to_numpy(zero_copy_only=False)
        texts, parts = words.filter(place.is_null()).to_pylist(), [(ids, sizes)]
        for at in range(0, len(texts), 1000):
            (own,) = self._whole([" " + " ".join(texts[at : at + 1000])])
            parts.append((own, np.diff(np.flatnonzero(self.spaced[own]), append=len(own))))
        chosen = place.fill_null(0).to_numpy().astype(np.int64)
        chosen[new] = len(earlier) + np.arange(len(texts))
        ids, sizes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        self.last = words.cast(earlier.type), *gather(ids, sizes, chosen)
        return self.last[1:]

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of whole texts, each followed by ``end_id``: for some texts at a time, all their ids and the bounds of each text.

        A null text counts as empty.
        """
        column = pc.fill_null(column, "")
        loose = pc.match_substring_regex(column, _LOOSE)
        split = pc.split_pattern(pc.if_else(loose, "", column), " ")
        ends = split.offsets.to_numpy().astype(np.int64)
        ends = ends - ends[0]
        words = split.flatten()
        first = pc.if_else(loose, column, words.take(pa.array(ends[:-1]))).dictionary_encode()  # these have no space before them
        inner = np.ones(len(words), dtype=bool)
        inner[ends[:-1]] = False
        others = words.filter(pa.array(inner)).dictionary_encode()
        starts = self._whole(first.dictionary.to_pylist())
        inside, counts = self._words(others.dictionary)
        ids, sizes = np.concatenate([[np.uint32(end_id)], *starts, inside]), np.concatenate([[1], [len(s) for s in starts], counts]).astype(np.int64)
        chosen = np.zeros(len(words), np.int64)
        chosen[~inner] = 1 + first.indices.to_numpy()
        chosen[inner] = 1 + len(starts) + others.indices.to_numpy()
        text = 0
        while text < len(column):  # some texts at a time, since the positions take more room than the ids
            stop = max(text + 1, int(np.searchsorted(ends, ends[text] + CHUNKS_TOGETHER, "right")) - 1)
            bounds = ends[text : stop + 1] - ends[text]
            own = np.insert(chosen[ends[text] : ends[stop]], bounds[1:], 0)
            found, size = gather(ids, sizes, own)
            yield found, running(size)[bounds + np.arange(len(bounds))]
            text = stop


@lru_cache(maxsize=2)
def spaced_encoder(path: str) -> SpacedEncoder:
    """The encoder for a vocabulary file, read once per process."""
    return SpacedEncoder(path)
