"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, among: Column | None = None) -> DataFrame:
    """Up to `rows` labelled documents as (text, label), chosen by a hash of doc_id.

    Only the chosen ids (at most `rows`) are sent to the scan of `docs`, so
    texts aren't shuffled. Rows without doc_id or label don't take part, nor do
    ids outside `among`, a condition on doc_id. Of several labels of a document
    the largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if among is not None:
        known = known.where(among)
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
