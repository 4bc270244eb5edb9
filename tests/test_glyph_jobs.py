"""Jobs on trained glyph networks, run on small made-up images."""

from dataclasses import replace

import numpy as np
import pytest

from tablelearn.plans import glyphs

NETWORK_JOBS = [glyphs.glyph_per_class_noise, glyphs.glyph_mlp_extended, glyphs.glyph_network_search, glyphs.glyph_fill_labels]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("glyphs")), np.random.default_rng(3)
    rows = [(i, rng.integers(0, 256, 784).astype(float).tolist(), i % 3) for i in range(66)]
    images = spark.createDataFrame(rows, "image_id long, pixels array<double>, label int")
    images.select("image_id", "pixels").write.parquet(f"{folder}/glyph_images.parquet")
    images.where("image_id < 60").select("image_id", "label").write.parquet(f"{folder}/glyph_labels.parquet")
    return folder


@pytest.fixture
def short_training(monkeypatch):
    short = lambda cfg: replace(cfg, epochs=1)
    for name in ("BASELINE", "ADAM", "EXTENDED"):
        monkeypatch.setattr(glyphs, name, short(getattr(glyphs, name)))
    monkeypatch.setattr(glyphs, "SEARCH", {name: short(cfg) for name, cfg in glyphs.SEARCH.items()})


@pytest.mark.parametrize("job", NETWORK_JOBS, ids=lambda job: job.__name__)
def test_network_jobs_pair_and_split_images_once(spark, made_up, short_training, monkeypatch, job):
    calls, pair = [], glyphs.paired
    monkeypatch.setattr(glyphs, "paired", lambda *a: calls.append(a) or pair(*a))
    out = job(spark, made_up).toPandas()
    assert len(calls) == 1
    if job is glyphs.glyph_fill_labels:
        assert sorted(out.image_id) == list(range(60, 66)) and out.predicted.between(0, 46).all()
    if job is glyphs.glyph_per_class_noise:
        assert set(out.model) == {"baseline", "adam", "search_best"} and (out[out.sigma == 0]["drop"] == 0).all()
        assert (out.groupby("label").n.nunique() == 1).all()


def test_labels_are_not_sent_to_every_machine(spark, made_up, short_training, capsys):
    for df in (glyphs.paired(spark, made_up), glyphs.glyph_fill_labels(spark, made_up)):
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
