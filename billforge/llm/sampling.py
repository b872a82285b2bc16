"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About `rows` of the documents that `labels` names, with its columns.

    `labels` has one row for each `doc_id`. Documents are chosen by a hash of
    their ids, so the same data gives the same sample. The chosen labels are
    few by that bound, so they are sent to the documents and no text moves.
    """
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
