"""Array files make the round trip unchanged and open in NumPy; ingestion reports what is wrong with its files."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.plans import glyphs
from tablelearn.sources.array_files import read_array_files, write_array_files


def test_round_trip(spark, tmp_path):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(500, 6)) * 1e3
    rows = [(int(k) * 7 - 100, int(k % 5), v.tolist()) for k, v in enumerate(values)]
    odd = [(5000, 1, [1.0]), (5001, 1, None), (5002, 1, [None] * 6), (5003, None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "id long, label int, x array<double>").repartition(6)
    files = f"{tmp_path}/a/x.npy", f"{tmp_path}/a/y.npy"
    assert write_array_files(df, "id", "x", "label", (2, 3), *files) == 500
    assert np.array_equal(np.load(files[0]), values.reshape(500, 2, 3)) and np.array_equal(np.load(files[1]), np.arange(500) % 5)
    back = sorted(read_array_files(spark, *files).collect())
    assert [(r.position, r.label, r["values"]) for r in back] == [(k, label, x) for k, (_, label, x) in enumerate(rows)]
    np.save(files[1], np.arange(3))
    with pytest.raises(ValueError):
        read_array_files(spark, *files)
    assert write_array_files(df.limit(0), "id", "x", "label", (2, 3), *files) == 0
    assert read_array_files(spark, *files).count() == 0


def test_ingest_reports_faults(spark, tmp_path, caplog):
    images = [(k, [float(k)] * 784) for k in range(20)] + [(20, [999.0] * 784), (21, [1.0])]
    spark.createDataFrame(images, "image_id long, pixels array<double>").write.parquet(f"{tmp_path}/glyph_images.parquet")
    spark.createDataFrame([(k, k % 47) for k in range(18)] + [(20, 3), (19, 60)], "image_id long, label int").write.parquet(f"{tmp_path}/glyph_labels.parquet")
    with caplog.at_level("INFO"):
        out = glyphs.glyph_ingest(spark, str(tmp_path))
    assert "2 of 22 images have no label" in caplog.text and "2 images have damaged pixels, and 1 labels" in caplog.text
    assert {r["split"]: r["count"] for r in out.groupBy("split").count().collect()} == {"test": 4, "validation": 4, "train": 12}
    assert out.where(F.col("pixels")[0] * 255 != F.col("image_id")).count() == 1
    folder = os.path.dirname(os.path.dirname(os.path.dirname(out.inputFiles()[0]))).removeprefix("file://")
    assert spark.read.parquet(f"{folder}/report").first().unlabeled_images == 2
