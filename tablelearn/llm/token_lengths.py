"""Exact histogram of encoded lengths, and what it says about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches
from tablelearn.llm.vocabulary import library_encoder, send_file, task_file
from tablelearn.session import stored

#: Neighbouring lengths that are summed in one task.
LENGTHS_TOGETHER = 4096


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """One row per text with its number of tokens, ``n_tokens``; a null text has none."""
    name = send_file(df.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(task_file(vocabulary, name))
        for batch in batches:
            counts = [len(ids) for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], names=["n_tokens"])

    return map_batches(df.select(F.col(text)), run, "n_tokens long")


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Totals for every length that occurs, taken as a context limit.

    Returns for each ``n_tokens``: ``documents`` of just that length, ``longer_documents`` above it,
    ``tokens`` in documents up to that length, ``truncated_tokens`` (all tokens left when every
    document is cut to that length) and ``quantile`` (share of documents up to that length).
    Null lengths are left out; an empty table gives an empty histogram.
    """
    counts = lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens")).agg(F.count("*").alias("documents"))
    counts = stored(counts.withColumns({"part": F.floor(F.col("n_tokens") / LENGTHS_TOGETHER), "own_tokens": F.col("n_tokens") * F.col("documents")}), "lengths")
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each LENGTHS_TOGETHER lengths
    parts = counts.groupBy("part").agg(F.sum("documents").alias("d"), F.sum("own_tokens").alias("t"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "part",
        *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"),
    )
    above = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda own, after: F.coalesce(F.sum(own).over(above), F.lit(0)) + F.col(after)
    return (
        counts.join(parts, "part")
        .withColumns({"longer_documents": suffix("documents", "d_after"), "longer_tokens": suffix("own_tokens", "t_after")})
        .select(
            "n_tokens",
            "documents",
            "longer_documents",
            (F.col("t_all") - F.col("longer_tokens")).alias("tokens"),
            (F.col("t_all") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
            (1 - F.col("longer_documents") / F.col("d_all")).alias("quantile"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, which need not be a length that occurs."""
    row = histogram.agg(
        F.max(F.when(F.col("n_tokens") <= limit, F.col("tokens"))).alias("tokens"),
        F.sum(F.when(F.col("n_tokens") > limit, F.col("documents"))).alias("longer"),
    ).first()
    return (row["tokens"] or 0) + limit * (row["longer"] or 0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("quantile") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]
