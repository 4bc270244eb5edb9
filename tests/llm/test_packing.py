"""Packing into sequences: every id once, no gaps, and the mixture of sources in every stretch of sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm.packing import Mixture, deal, pack_documents
from tablelearn.llm.spaced_vocabulary import SpacedEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return SpacedEncoder(vocabulary)


def test_words_encode_as_whole_texts(encoder):
    draw = random.Random(9)
    parts = [" ", " ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "​", "a", "The", "it's", "12", "...", "é", "日本", "<|endoftext|>", "x" * 50]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(4000)] + ["a b c", "", " ", "a " * 3000]
    found = []
    for ids, bounds in encoder.encode(pa.array([*texts, None]), 0):
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    expected = [encoder.model.encode(t, add_special_tokens=False).ids + [0] for t in [*texts, ""]]
    assert found == expected


def test_deal_carries_deficits():
    quotas = np.array([[1, 2, 0, 97, 300], [80, 80, 80, 80, 80]])
    served = deal(quotas, np.full((50, 2), 8))
    grants = np.diff(served, axis=0)
    assert (grants >= 0).all() and (grants.sum(axis=2) == 8).all() and (served[-1] == quotas).all()
    owed = quotas * (np.arange(51) / 50)[:, None, None] - served
    assert np.abs(owed).max() < 2


@pytest.mark.parametrize("tokens", [[5], [1023, 1, 1], [100_000, 1, 30_000, 129, 55_555], [700] * 30, [1, 2, 3]])
def test_every_token_has_one_place(tokens):
    mixture, seen = Mixture(np.array(tokens), 1024, 128), []
    for source, n in enumerate(tokens):
        cuts = np.unique([0, *range(0, n, 777), n])
        for part in (slice(0, None, 2), slice(1, None, 2)):  # spans with gaps between them
            low, size = cuts[:-1][part], np.diff(cuts)[part]
            if len(low):
                span, start, length, sequence, offset = mixture.pieces(source, low, size)
                assert np.array_equal(np.bincount(span, length, minlength=len(low)), size)
                seen += [s * 1024 + o + k for s, o, c in zip(sequence, offset, length) for k in range(c)]
                assert (offset + length <= 1024).all()
    assert sorted(seen) == list(range(sum(tokens)))


def test_packing(spark, encoder, vocabulary):
    draw = random.Random(1)
    documents = [(k, draw.choice("aaaaabbc"), "word " * draw.randint(0, 900) + str(k)) for k in range(400)]
    documents += [(400, None, "no source"), (401, "a", None), (402, "d", ""), (403, "a", "long " * 20000), (403, "a", "again")]
    df = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, source string, text string, start int").repartition(6)
    rows = pack_documents(df, vocabulary, 0, with_ids=True).collect()
    places, texts, shares = {}, defaultdict(list), defaultdict(Counter)
    sources = {k: s for k, s, _ in documents}
    for r in rows:
        assert len(r.ids) == r.length > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        texts[r.doc_id, r.doc_tokens].append((r.start, r.ids))
        shares[r.sequence_id][sources[r.doc_id]] += r.length
        for k in range(r.length):
            assert places.setdefault((r.sequence_id, r.offset + k), r) is r
    encoded = {(k, len(ids) + 1): [*ids, 0] for k, _, t in documents for ids in [encoder.model.encode(t or "").ids]}
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in texts.items()} == encoded
    total = sum(map(len, encoded.values()))
    assert sorted(places) == [(k // 1024, k % 1024) for k in range(total)]
    whole = Counter()
    for shown in shares.values():
        whole.update(shown)
    for at in range(0, total // 1024 - 8, 8):  # eight sequences together show the mixture
        for name, n in whole.items():
            assert abs(sum(shares[at + k][name] for k in range(8)) - n / total * 8192) <= 512
    assert pack_documents(df.limit(0), vocabulary, 0).count() == 0
