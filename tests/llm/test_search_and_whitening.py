"""Ranked search and whitening against plain versions on small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablelearn.llm.ranked_search import Queries, ranked_search
from tablelearn.llm.whitening import whiten

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking_by_brute_force(documents, queries, top=10):
    bags = {k: Counter(terms(t)) for k, t in documents}
    count, length = sum(map(bool, bags.values())), sum(sum(b.values()) for b in bags.values())
    having = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in queries:
        scores = []
        for key, bag in bags.items():
            m = 25 + 75 * sum(bag.values()) * count // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if bag[t])
            if score:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search(spark):
    draw = random.Random(3)
    words = ["the", "Of", "und", "é", "É", "x1", "日本", *(f"w{k}" for k in range(60))]
    text = lambda n: "".join(draw.choice(words[: draw.choice([5, 67])]) + draw.choice([" ", "-", "\n", "_"]) for _ in range(n))
    documents = [(k, text(draw.choice([0, 3, 40, 200]))) for k in range(300)]
    documents += [(1000 + k, documents[5][1] + "tie") for k in range(30)] + [(2000, None), (2001, "?!"), (2002, "w1 " * 20000)]
    queries = [(k, text(draw.randint(1, 40))) for k in range(25)] + [(90, "THE the of"), (91, "absent"), (92, ""), (93, None), (94, "tie")]
    df = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(7)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = sorted((r.item_id, r.rank, r.doc_id, r.score) for r in ranked_search(df, asked).collect())
    assert found == ranking_by_brute_force(documents, queries)
    assert ranked_search(df.limit(0), asked).count() == 0
    assert ranked_search(df, asked.limit(0)).count() == 0
    assert ranked_search(df, asked.where("item_id = 90").unionAll(asked.where("item_id = 90")), top=3).count() == 6


def test_shared_terms_are_added_once():
    texts = ["a b c d e", "a b c d f", "a b c d g h", "h g", "a a a a", "z"]
    sums = Queries.of(list(range(6)), texts).sums
    assert len(sums.nodes) < sum(len(t.split()) for t in texts) - 8
    values = np.zeros((sums.size, 2), np.int64)
    values[: sums.terms] = np.arange(2 * sums.terms).reshape(-1, 2) ** 3
    names = sorted({w for t in texts for w in t.split()}, key=lambda w: Queries.of([0], [w]).hashes[0])
    expected = [sum(values[names.index(w)].copy() for w in t.split()) for t in texts]
    assert np.array_equal(sums.evaluate(values), expected)


def whole(vector):
    return [math.floor(64 * c) + 1_000_000 for c in vector]


@pytest.mark.parametrize("kind", ["plain", "dependent"])
def test_whitening(spark, kind):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 20)) * np.geomspace(3000, 0.1, 20)
    if kind == "dependent":
        vectors[:, 4] = 0.5
        vectors[:, 6:12] = np.floor(vectors[:, 5:6])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, vectors[7].tolist()) for k in range(50)]
    odd = [(2000, None), (2001, [1.0, None] * 10), (2002, [math.nan] * 20), (2003, [math.inf] * 20), (2004, []), (2005, [1.0])]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<double>, n int").repartition(5)
    out = whiten(df).toPandas()
    fit = np.unique([whole(v) for _, v in rows], axis=0).astype(float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    count = min(16, int(np.sum(values > 1e-9 * values[0])))
    assert len(out) == count * len(rows) and set(out.vec_id) == {k for k, _ in rows}
    assert (out.n == 400).all() and (out.identity_error < 1e-9).all()
    x = np.array([whole(v) for _, v in sorted(rows)])
    table = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - fit.mean(axis=0)) @ axes[:, :count] / np.sqrt(values[:count])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-6)
    shares = out.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[:count] / values.sum(), rtol=1e-6)
    exact = ((400 * x - fit.sum(axis=0).astype(int)) ** 2).sum(axis=1)
    assert np.array_equal(out.sort_values(["component", "vec_id"]).deviation.to_numpy()[: len(rows)], exact)


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(df).count() == whiten(df.limit(0)).count() == whiten(df.where("vec_id = 1")).count() == 0
