"""Prepare a corpus for training: five stages, each working on what the one before it kept.

A stage takes ``(spark, docs, data_dir)``.  All but the last return documents with
their columns as they came.  :func:`run` writes each result as Parquet and reads it for the next stage, so a
lost executor never costs more than its stage.

Null texts count as empty ones, which the quality model rejects.  Columns that the stages don't know stay as they are,
whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.bpe import encode_documents
from tablelearn.llm.decontaminate import find_leaks
from tablelearn.llm.line_quality import fit_quality, score_quality
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.queries import GOOD_SCORE, table, vocabulary_file
from tablelearn.llm.site_lines import drop_site_lines
from tablelearn.session import stored


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet, made from ``name``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    score = unused(docs, "score")
    return score_quality(docs, model, score=score).where(F.col(score) >= GOOD_SCORE).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return drop_site_lines(docs, "source", dropped=unused(docs, "n_dropped_lines")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies, which share four fifths of their five-word runs or more."""
    return docs.join(near_duplicates(docs, similarity=0.8).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = stored(find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, vocabulary_file(), outputs=("ids",))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
