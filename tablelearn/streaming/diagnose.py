"""Diagnose samples as they arrive, with a saved preparation and model.

Scores depend on one sample and the saved model alone, so arrival order and delivery boundaries don't matter.  The
file sink commits each micro-batch once: after a stop the stream goes on where it was.  Samples that a later file
repeats give equal rows, which reading the scores reduces to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.plans.cells import TRAIN_BATCH, load_diagnosis_model, score_samples
from tablelearn.sources.tables import stream_table


def start_diagnosing(spark: SparkSession, source: str, model: str, scores: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score the new samples among the files under ``source`` with the model saved at ``model``."""
    samples = stream_table(spark, source, "cell_samples", max_files_per_trigger)
    scored = score_samples(samples.where(F.col("batch") != TRAIN_BATCH), *load_diagnosis_model(spark, model))
    w = scored.writeStream.format("parquet").option("path", scores).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    """One row per sample scored so far."""
    return spark.read.parquet(scores).distinct()
