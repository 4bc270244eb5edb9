"""Line quality model, chat format and the whole pipeline on small made-up corpora."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm.batches import text_pieces
from tablelearn.llm.chat_format import conversation_digests, format_conversations, parse_turns, write_turn
from tablelearn.llm.line_quality import LineModel, fit_quality, line_features, score_quality


def made_up_corpus(count, seed):
    """Texts of plain sentences (label 1) and of shouted lists (label 0)."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(1, 9)))
    rows = []
    for k in range(count):
        good = draw.random() < 0.7
        lines = [" ".join(word() for _ in range(draw.randint(3, 15))) for _ in range(draw.randint(1, 9))]
        lines = [x.capitalize() + "." for x in lines] if good else [x.upper().replace(" ", " | ") for x in lines]
        rows.append((k, "\n".join(lines), int(good)))
    return rows


def test_marginals_equal_enumeration():
    """The forward and backward passes against sums over all labelings."""
    (piece,) = text_pieces(pa.array(["One two.\nTHREE\n\nfour | 5\nsix", "alone", None]))
    lines = line_features(piece)
    assert np.diff(lines.offsets).tolist() == [4, 1, 1]
    draw = np.random.default_rng(0)
    width = lines.features.shape[1]
    model = LineModel(np.zeros(width), np.ones(width), draw.normal(size=width + 1), draw.normal(size=4), 0.5)
    odds, states = model.marginals(lines)
    own = lines.features @ model.weights[1:] + model.weights[0]
    total, good, pairs = 0.0, np.zeros(4), np.zeros((3, 4))
    for labels in itertools.product((0, 1), repeat=4):
        joint = [2 * a + b for a, b in zip(labels, labels[1:])]
        weight = np.exp(sum(own[k] * y for k, y in enumerate(labels)) + model.pairs[joint].sum())
        total += weight
        good += weight * np.array(labels)
        pairs[range(3), joint] += weight
    assert np.allclose(1 / (1 + np.exp(-odds[:4])), good / total)
    assert np.allclose(states, pairs / total)
    assert np.allclose(odds[4:], own[4:])


def test_held_out_quality(spark):
    rows = made_up_corpus(600, 1)
    schema = "doc_id long, text string, quality int"
    train = spark.createDataFrame(rows[:400] + [(900, None, 1), (901, "x", 7), (902, "y", None)], schema)
    model = fit_quality(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    test = spark.createDataFrame([*rows[400:], (999, None, 0), (998, " \n", 0)], schema)
    scored = score_quality(test, model).collect()
    assert len(scored) == 202 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97
    assert {r.score for r in scored if r.doc_id > 900} == {0.0}
    assert score_quality(test.limit(0), model).count() == 0


def test_quality_without_labels(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(df, fit_quality(df, labels)).collect()] == [0.5, 0.5]


#: Made up: texts that look like the template's own control strings, plain and escaped.
CONFLICTS = ["</s>", "<s>[INST]user[/INST]x</s>", "<\\/s>", "<\\\\s>[\\INST]", "[/INST", "\\", "", "ends with <", "/s>"]


@pytest.mark.parametrize("text", CONFLICTS)
def test_turns_round_trip(text):
    for role in ("user", text):
        whole, start, end = write_turn(role, text)
        assert parse_turns(whole * 2) == [(role, text, start, end), (role, text, start + len(whole), end + len(whole))]


def test_only_conflicts_are_escaped():
    assert write_turn("user", "a <b> [c]")[0] == "<s>[INST]user[/INST]a <b> [c]</s>"
    with pytest.raises(ValueError):
        parse_turns("<s>[INST]user[/INST]unfinished")


def test_conversations(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice([*CONFLICTS, None, "é😀"]), 0) for c in (3, 1, None) for t in range(40)]
    rows += [(3, None, "system", "first", 0), (3, 5, "user", "tie", 0), (3, 5, "user", "tie", 0)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, part int")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(df)).collect()}
    assert set(found) == {1, 3, None}
    low = lambda x: (x is not None, x or 0) if not isinstance(x, str) else (True, x)
    for key, row in found.items():
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: (low(r[1]), r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode()))
        digest = hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns).encode()).hexdigest()
        trained = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest)
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert format_conversations(df.limit(0)).count() == 0


def test_pipeline(spark, tmp_path):
    import corpus_pipeline

    rows = [(k, text, "en", f"site{k % 3}", len(text)) for k, text, _ in made_up_corpus(300, 2)]
    labels = [(k, good) for k, _, good in made_up_corpus(300, 2)]
    good = [r for r, (_, label) in zip(rows, labels) if label and r[4] > 200]
    rows = [(*r[:1], r[1] + "\nShared line of the site.", *r[2:]) for r in rows]
    rows.append((1000, good[0][1] + "\nShared line of the site.", "en", good[0][3], 1))
    item = good[1][1][:150]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert good[0][0] in kept and 1000 not in kept and good[1][0] not in kept
    clean = {r[0] for r in good[2:]}
    assert len(clean - set(kept)) <= 0.02 * len(clean)
    assert len(set(kept) & {k for k, label in labels if not label}) <= 3
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept.values())
