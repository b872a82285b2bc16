"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id that it is connected with.

    `links` has long columns `a` and `b`. Returns `id` and `component`, one row
    for each id that has a link to another. Every step hangs the neighbours of
    an id under the smallest one known there, which shortens the longest path
    by a constant factor. Minima are combined before the shuffle and the joins
    can be split, so an id with very many links does not burden one task.
    """
    tree = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = tree.union(tree.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        root = raised.groupBy("a").agg(F.min("b").alias("low"))
        joined = raised.join(root, "a")
        tree = stored(
            joined.select("a", F.col("low").alias("b"))
            .union(joined.where("b <> low").select("b", "low"))
            .where("a <> b")
            .distinct(),
            "links",
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
                tree.groupBy(F.col("b").alias("id")).agg(F.min("b").alias("component"))
            )
        before = now
