"""Running totals over tables of any size, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.llm.storage import stored


def running_totals(rows: DataFrame, group: list[str], order: list[Column], amounts: dict[str, Column]) -> DataFrame:
    """Add, for each entry of `amounts`, its sum over the rows that come before in the same group.

    Rows are dealt out by ranges of (group, order), so a large group spans
    many tasks. Each range is summed by itself, and one row for each group and
    range carries the sums on to the next range. Rows that are equal in
    `order` come in any order. Null is a group like any other.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *group, *order) if group or order else rows
    # Stored, since the limits of the ranges come from a sample and a second run may draw another.
    dealt = stored(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(group)], F.lit(0).alias("one"))
    dealt = dealt.withColumn("_key", key)
    within = Window.partitionBy("_key", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_key", "_range").agg(*[F.sum(a).alias(name) for name, a in amounts.items()])
    carried = sums.select("_key", "_range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_to_{n}") for n in amounts])
    inside = dealt.withColumns({n: F.coalesce(F.sum(a).over(within), F.lit(0)) for n, a in amounts.items()})
    return (
        inside.join(carried, ["_key", "_range"])
        .withColumns({n: F.col(n) + F.col(f"_to_{n}") for n in amounts})
        .drop("_key", "_range", *[f"_to_{n}" for n in amounts])
    )
