"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline


def test_near_copies_from_four_fifths_are_dropped(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [words, words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]]  # 86 of 106 five-word runs in common
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [0]


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    draw = random.Random(2)
    sentence = lambda k: " ".join(draw.choice(["the", "river", "walked", "slowly", "under", "old", "bridges", f"w{k}"]) for _ in range(12)) + "."
    good = [(k, "a", "Menu of the site\n" + "\n".join(sentence(k) for _ in range(6))) for k in range(60)]
    bad = [(100 + k, "a", " ".join(draw.choice(["$$", "##", "|", "x1", "%%"]) for _ in range(60))) for k in range(60)]
    rows = [(*row, len(row[2]), f"s{row[0]}", -row[0]) for row in good + bad] + [(500, "a", None, None, "s500", -500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long, Score string, n_dropped_lines int")
    labels = spark.createDataFrame([(k, int(k < 100)) for k, *_ in good + bad], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        kept = corpus_pipeline.drop_common_lines(spark, corpus_pipeline.keep_good(spark, table, str(tmp_path)), str(tmp_path))
        assert kept.columns == docs.columns
        found = sorted(kept.collect())
        assert [r.doc_id for r in found] == ([k for k, *_ in good] if table is docs else [])
        assert all((r.Score, r.n_dropped_lines, r.n_chars) == (f"s{r.doc_id}", -r.doc_id, len(r.text)) and "Menu" not in r.text for r in found)
