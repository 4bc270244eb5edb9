"""Jobs over the corpus tables: each reads its tables from a folder and returns one table.

Jobs that need tokens read a vocabulary file from the folder that the
environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.bpe import encode_documents
from tablelearn.llm.decontaminate import find_leaks
from tablelearn.llm.line_quality import fit_quality, score_quality
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.packing import pack_documents
from tablelearn.llm.ranked_search import ranked_search
from tablelearn.llm.repetition import repetition_coverage
from tablelearn.llm.secret_scan import KINDS, find_secrets, listed
from tablelearn.llm.site_lines import drop_site_lines, html_text, url_host
from tablelearn.llm.token_blocks import read_token_blocks, write_token_blocks
from tablelearn.llm.token_lengths import count_tokens, length_histogram
from tablelearn.llm.whitening import whiten
from tablelearn.session import scratch_path, stored

#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Id that ends each document in written token files.
END_ID = 1


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file that the jobs encode with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both results."""
    return encode_documents(table(spark, data_dir, "documents"), vocabulary_file(), outputs=())


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its length and by how much of it is repeated."""
    found = repetition_coverage(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets of every document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda x: x["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read them back."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(table(spark, data_dir, "documents"), vocabulary_file(), path, END_ID)
    return read_token_blocks(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are nearly the same and keep one of each group."""
    return near_duplicates(table(spark, data_dir, "documents"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of encoded lengths with the totals for every context limit."""
    return length_histogram(count_tokens(table(spark, data_dir, "documents"), vocabulary_file()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without its host's boilerplate lines."""
    pages = table(spark, data_dir, "pages").select("page_id", url_host(F.col("url")).alias("host"), html_text(F.col("html")).alias("text"))
    return drop_site_lines(stored(pages, "page-text"), "host")


def held_out(key: Column) -> Column:
    """A fifth of all keys, which no model is fitted on."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model fitted on labelled ones that aren't held out."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 principal components of every embedding, scaled to the same variance."""
    return whiten(table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences that keep the corpus's mixture of sources."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), end_id=0)
