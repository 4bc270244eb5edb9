"""Encoding, decoding, packed token files and length totals against the tokenizers library and plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelearn.llm.bpe import ByteDecoder, MergeRules, WordEncoder, encode_documents
from tablelearn.llm.token_blocks import pack_ids, read_token_blocks, unpack_ids, write_token_blocks
from tablelearn.llm.token_lengths import count_tokens, length_histogram, length_quantile, truncated_total
from tablelearn.llm.vocabulary import LibraryEncoder
from tablelearn.session import scratch_path

PIECES = ["a", "the", "ing", "'s", "'", "É", "É", "Σ", "İ", "ß", "1", "½", "中", "́", " ", "\n", "\x1c", "\x85", "\x00", "😀", ",,", "<|endoftext|>", "<|", "ﬁ", "　"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def coder(vocabulary):
    return WordEncoder(vocabulary)


def test_encoding_equals_the_library(coder, library):
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(coder.encode(text)) == ids, repr(text)
        assert "".join(coder.decode(ids, block=3)) == library.decode(ids, skip_special_tokens=False)


def test_columns_equal_the_library(coder, vocabulary, library, monkeypatch):
    monkeypatch.setattr("tablelearn.llm.vocabulary.REMEMBERED_WORDS", 50)
    monkeypatch.setattr("tablelearn.llm.vocabulary.CHUNKS_TOGETHER", 20)
    column = lambda texts: pa.array(["cut off", *texts], pa.string())[1:]
    draw = random.Random(9)
    pieces = [*PIECES, " ", " ", "Word,", "ÀÉ.", "'", "_", "x" * 50, "\x1f"]
    texts = [None, *("".join(draw.choice(pieces) for _ in range(draw.randint(0, 30))) for _ in range(3000))]
    for found in (LibraryEncoder(vocabulary).encode(column(texts)), coder.encode_column(column(texts))):
        for text, ids in zip(texts, found, strict=True):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_longer_than_the_buffer(coder, library):
    draw = random.Random(4)
    for letters in ("aetinohrs", "aab", "-=_", "中é"):
        text = "".join(draw.choice(letters) for _ in range(9000))
        assert list(coder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_lookahead_of_a_chain_of_rules():
    """In ab|bc|cd, read from the right, one letter decides how all before it pair up."""
    letters = "abcde"
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    vocabulary = {t: i for i, t in enumerate([*letters, *("".join(m) for m in merges)])}
    rules = MergeRules(vocabulary, merges)
    assert rules.lookahead == 4
    ids = lambda text: [rules.tokens[i] for i in rules.merge([vocabulary[c] for c in text])]
    assert ids("abcd") == ["ab", "cd"]
    assert ids("abcde") == ["a", "bc", "de"]


def test_rules_that_remake_a_token_are_refused():
    with pytest.raises(ValueError):
        MergeRules({"a": 0, "b": 1, "ab": 2, "abb": 3, "bb": 4}, [("a", "b"), ("b", "b"), ("ab", "b"), ("a", "bb")])


def test_byte_decoder_keeps_unfinished_letters(vocabulary):
    library = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
    decoder = ByteDecoder(library.get_vocab())
    text = "naïve 😀 中文 text"
    parts = [decoder.feed([i]) for i in library.encode(text, add_special_tokens=False).ids]
    assert "".join(parts) + decoder.finish() == text
    assert "" in parts and "�" not in "".join(parts)


def test_document_digests(spark, vocabulary, library):
    texts = [(1, "Hello there, it's 12"), (2, None), (3, ""), (3, ""), (4, "x" * 5000), (None, "a b")]
    df = spark.createDataFrame([(k, t, 7) for k, t in texts], "doc_id long, text string, n_tokens int")
    rows = encode_documents(df, vocabulary).collect()
    assert len(rows) == len(texts)
    for (key, text), row in zip(texts, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.doc_id, row.n_tokens, row.ids, row.decoded) == (key, len(ids), ids, decoded)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(df.limit(0), vocabulary, outputs=()).collect() == []


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32])
def test_blocks_round_trip(size, top):
    draw = np.random.default_rng(size + top)
    ids = draw.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
    ids[draw.random(size) < 0.03] = 2**32 - 1
    body = pack_ids(ids)
    assert (unpack_ids(body) == ids).all()
    assert (unpack_ids(body, 100, 300) == ids[100:300]).all()


def test_blocks_store_outliers_apart():
    ids = np.arange(1000, 1128, dtype=np.uint32)
    with_outlier = ids.copy()
    with_outlier[5] = 2**31
    assert len(pack_ids(with_outlier)) == len(pack_ids(ids)) + 5


def test_token_files(spark, vocabulary, library):
    texts = {5: "some words", -3: None, 12: "more, " * 30000, 7: "", 9: "É"}
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string")
    path = scratch_path(spark, "test-blocks")
    write_token_blocks(df, vocabulary, path, end_id=1)
    start = 0
    rows = read_token_blocks(spark, path).orderBy("key").collect()
    assert [r.key for r in rows] == sorted(texts)
    for row in rows:
        ids = [*library.encode(texts[row.key] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = scratch_path(spark, "test-blocks")
    write_token_blocks(df.limit(0), vocabulary, empty, end_id=1)
    assert read_token_blocks(spark, empty).count() == 0


def test_length_totals(spark, vocabulary):
    draw = random.Random(1)
    lengths = [draw.choice([0, 1, 3, 5000, draw.randint(0, 20000)]) for _ in range(400)]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long")).cache()
    for row in histogram.collect():
        n = row.n_tokens
        assert row.documents == lengths.count(n)
        assert row.longer_documents == sum(x > n for x in lengths)
        assert row.tokens == sum(x for x in lengths if x <= n)
        assert row.truncated_tokens == sum(min(x, n) for x in lengths)
    for limit in (0, 2, 4096, 10**6):
        assert truncated_total(histogram, limit) == sum(min(x, limit) for x in lengths)
    assert length_quantile(histogram, 0.5) == sorted(lengths)[199]
    assert length_histogram(histogram.limit(0)).count() == 0
    counted = count_tokens(spark.createDataFrame([("a b c",), (None,), ("",)], "text string"), vocabulary)
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 3]
