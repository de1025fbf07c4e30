"""Bounded samples of labelled texts, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `limit` documents, chosen by a hash of their id.

    Only the chosen ids and labels are broadcast, so the bound on their size is `limit`. An id that
    repeats counts once, with its largest label and the first of its texts in code-point order.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("bigint").alias("_id"), F.col(label).cast("int").alias("label"))
              .groupBy("_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(limit))
    return docs.select(F.col("doc_id").cast("bigint").alias("_doc"), F.col("text").cast("string")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).groupBy("_id", "label").agg(
        F.min("text").alias("text")).select("text", "label")
