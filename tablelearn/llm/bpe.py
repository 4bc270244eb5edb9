"""Byte-pair encoding and decoding as streaming transducers with bounded memory.

Encoding.  A merge list decides how far text that is still to come can change
the tokens before it.  Two runs over texts with a common beginning differ, at
any time, only to the right of some boundary.  That boundary moves left only
when a rule ``(w, s)`` joins ``w`` across it in one run and not in the other;
the next such rule comes later in the merge list, and its right part begins
with ``w``.  The longest chain of such rules therefore bounds the reach of later
text: :meth:`MergeRules.lookahead`.  The encoder keeps a buffer a little longer
than that reach, emits every token that ends before it, and goes on from there,
since the tokens after a token boundary are those of the rest alone.

Decoding.  Every token stands for some bytes.  A state machine turns the bytes
into text and keeps back only an unfinished character.

Words come again and again, so each worker keeps the tokens of recent short
words.  The store has a fixed size; longer words always stream.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches
from tablelearn.llm.vocabulary import RecentTokens, byte_alphabet, encode_texts, send_file, task_file

#: Symbols of a word read beyond the lookahead before tokens are emitted.
BLOCK_SYMBOLS = 128


class MergeRules:
    """A merge list over token ids: rule ``n`` joins two tokens into a third."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        """``merges`` in order of priority.  Raises ValueError unless each rule makes a token that no
        earlier rule makes or uses, which is what the lookahead rests on and what training gives."""
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        self.tokens = {i: t for t, i in vocabulary.items()}
        reach: dict[str, int] = {}
        used: set[str] = set()
        made: set[str] = set()
        self.lookahead = 1
        size = lambda t: len(t.removesuffix(word_end)) if word_end and len(t) > len(word_end) else len(t)
        for rank, (left, right) in enumerate(merges):
            token = left + right
            if token in used or token in made:
                raise ValueError(f"rule {rank} makes {token!r}, which an earlier rule makes or uses")
            used.update((left, right))
            made.add(token)
            self.rules[vocabulary[left], vocabulary[right]] = rank, vocabulary[token]
            longest = size(left) + max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), longest)
            self.lookahead = max(self.lookahead, longest)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the rules to a whole sequence, first rule first, from left to right."""
        find, none = self.rules.get, (1 << 60, 0)
        while len(ids) > 1:
            found = [find(pair, none) for pair in zip(ids, ids[1:])]
            best = min(found)
            if best is none or best[0] == none[0]:
                break
            if found.count(best) == 1:
                at = found.index(best)
                ids[at : at + 2] = [best[1]]
                continue
            out, at, last = [], 0, len(ids) - 1
            while at <= last:
                if at < last and found[at] == best:
                    out.append(best[1])
                    at += 2
                else:
                    out.append(ids[at])
                    at += 1
            ids = out
        return ids

    def stream(self, symbols: Iterable[int], sizes: dict[int, int]) -> Iterator[int]:
        """Tokens of a word of any length; holds no more than the lookahead and one block of it.

        ``sizes``: how many symbols each token covers.
        """
        source, buffer = iter(symbols), []
        full = self.lookahead + BLOCK_SYMBOLS
        for symbol in source:
            buffer.append(symbol)
            if len(buffer) < full:
                continue
            done, stable = 0, len(buffer) - self.lookahead
            for token in self.merge(buffer[:]):
                if done + sizes[token] > stable:
                    break
                yield token
                done += sizes[token]
            del buffer[:done]
            full = max(self.lookahead + BLOCK_SYMBOLS, len(buffer) + BLOCK_SYMBOLS)
        yield from self.merge(buffer)


class WordEncoder:
    """Encoder and decoder of a vocabulary file with lower-cased, byte-level words that carry an end mark."""

    def __init__(self, path: str):
        """``path``: a JSON file of the ``tokenizers`` library whose model is BPE with an end-of-word suffix."""
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary = model["vocab"]
        split = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rules = MergeRules(self.vocabulary, map(tuple, split), self.end)
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        letters = byte_alphabet()
        self.inner = [self.vocabulary[letters[b]] for b in range(256)]
        self.final = [self.vocabulary[letters[b] + self.end] for b in range(256)]
        self.sizes = {i: len(t.removesuffix(self.end)) or len(t) for i, t in self.rules.tokens.items()}
        for b in range(256):
            self.sizes[self.inner[b]] = self.sizes[self.final[b]] = 1
        pattern = next(p for p in whole["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = self.rules.tokens | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.numbers = [str(i) for i in range(len(self.names))]
        self.recent = RecentTokens(lambda word: np.fromiter(self._tokens(word), np.uint32).tobytes())

    def _symbols(self, word: str) -> Iterator[int]:
        """Byte symbols of a word, the last one with the end mark; encodes a slice at a time."""
        last = len(word) - 1
        for at in range(0, len(word), 4096):
            body = word[at : at + 4096].encode("utf-8", "surrogatepass")
            if at + 4096 > last:
                yield from map(self.inner.__getitem__, body[:-1])
                yield self.final[body[-1]]
            else:
                yield from map(self.inner.__getitem__, body)

    def _words(self, chunk: str) -> Iterator[str]:
        """Words and special tokens of text without white space, in order and in lower case."""
        for part in self.specials.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                yield part
                continue
            if not part.isascii():
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))  # letter by letter: no final sigma
            else:
                part = part.lower()
            yield from (found[0] for found in self.words.finditer(part))

    def _tokens(self, word: str) -> Iterator[int]:
        if word in self.special:
            return iter((self.special[word],))
        return self.rules.stream(self._symbols(word), self.sizes)

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text, one after the other; texts and words of any length stream."""
        chunks = (found[0] for found in regex.finditer(r"[^ \t\n\r]+", text))
        return chain.from_iterable(map(self._tokens, chain.from_iterable(map(self._words, chunks))))

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of every text of a string column; a null text has none."""
        recent = self.recent.__getitem__
        return encode_texts(column, lambda chunks: [b"".join(map(recent, self._words(chunk))) for chunk in chunks])

    def decode(self, ids: Iterable[int], block: int = 1 << 16) -> Iterator[str]:
        """Text of a stream of ids, in blocks.

        The vocabulary file names no decoder, so tokens are written as they are spelled, with a space between.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids, gap = list(ids), b""
        for at in range(0, len(ids), block):
            yield state.decode(gap + b" ".join(map(self.names.__getitem__, ids[at : at + block])))
            gap = b" "
        yield state.decode(b"", final=True)


class ByteDecoder:
    """Incremental decoder of a byte-level vocabulary: feed ids, get the text that is complete so far."""

    def __init__(self, vocabulary: dict[str, int]):
        back = {c: b for b, c in byte_alphabet().items()}
        self.bytes = {i: bytes(back[c] for c in t) if all(c in back for c in t) else t.encode() for t, i in vocabulary.items()}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these ids complete; bytes of an unfinished character wait for the next call."""
        return self.state.decode(b"".join(map(self.bytes.__getitem__, ids)))

    def finish(self) -> str:
        """What is left: a replacement character if the stream ended inside a character."""
        return self.state.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, read once per process."""
    return WordEncoder(path)


def encode_documents(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """Encode and decode every text with the vocabulary file at the driver's path ``vocabulary``.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256``, and what ``outputs`` names: the ``ids`` and the ``decoded`` text.  A null or
    empty text has no tokens and decodes to an empty text.  Repeated rows give repeated
    results; other columns are not read.
    """
    name = send_file(df.sparkSession, vocabulary)
    types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    types |= {c: t for c, t in {"ids": pa.list_(pa.int32()), "decoded": pa.string()}.items() if c in outputs}
    sql = {"n_tokens": "long", "ids": "array<int>"}
    schema = ", ".join([f"`{key}` {dict(df.dtypes)[key]}", *(f"{c} {sql.get(c, 'string')}" for c in types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_encoder(task_file(vocabulary, name))
        for batch in batches:
            found = coder.encode_column(batch.column(1))
            for start in range(0, batch.num_rows, 256):
                part, rows = batch.slice(start, 256), []
                for ids in islice(found, part.num_rows):
                    ids = ids.tolist()
                    row = {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(" ".join(map(coder.numbers.__getitem__, ids)).encode()).hexdigest()}
                    digest, texts = hashlib.sha256(), []
                    for piece in coder.decode(ids):
                        digest.update(piece.encode())
                        if "decoded" in types:
                            texts.append(piece)
                    rows.append(row | {"decoded_sha256": digest.hexdigest(), "ids": ids, "decoded": "".join(texts)})
                arrays = [part.column(0), *(pa.array([row[c] for row in rows], t) for c, t in types.items())]
                yield pa.RecordBatch.from_arrays(arrays, names=[key, *types])
        coder.recent.forget()
        pa.default_memory_pool().release_unused()

    return map_batches(df.select(F.col(key), F.col(text)), run, schema)
