"""Ingest usage feeds continuously as services drop files into month folders.

The stream watches `{root}/usage/*/feeds/` with a declared schema. Each
micro-batch numbers its files' lines (header = line 1) and is written to the
usage table under its batch id, overwriting that batch's folder, so a batch
replayed after a restart replaces itself instead of adding rows. The file
source remembers every file name it has read, so a file that arrives again
under the same name adds nothing; the checkpoint keeps progress across stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billforge import schema as S
from billforge.plans.usage_review import LineClassifier, added_up, month_to_date
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sources.tables import BillingTables
from billforge.sources.usage import feed_reader, typed_feed_columns, with_line_numbers

# Header every streamed feed carries, in feed order.
FEED_HEADER = [h for _, _, h in S.USAGE_COLUMNS]


def _number_batch(batch: DataFrame, root: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    d = batch.withColumn("_path", F.expr("try_url_decode(_path)"))
    d = d.withColumn(
        "source_file",
        F.when(F.col("_path").contains(prefix), F.substring_index(F.col("_path"), prefix, -1)).otherwise(F.col("_path")),
    )
    d = with_line_numbers(d)
    d = d.withColumn("feed_month", F.regexp_extract(F.col("source_file"), r"([^/]+)/feeds/[^/]*$", 1))
    return d.select("source_file", "line_no", "feed_month", *S.USAGE_NAMES)


def start_usage_stream(
    spark: SparkSession,
    root: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ingesting `{root}/usage/*/feeds/*.csv` into the Parquet table `table`.

    With `summarise`, the table gets what it makes of each batch's lines
    instead of the lines.
    """
    # by default a file a week older than the newest is ignored, and its name forgotten
    reader = feed_reader(spark, FEED_HEADER, streaming=True).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(f"{root.rstrip('/')}/usage/*/feeds/*.csv")
    src = raw.select(
        *typed_feed_columns(FEED_HEADER),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = _number_batch(batch.withColumn("_rowid", F.monotonically_increasing_id()), root)
        (summarise(numbered) if summarise else numbered).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = src.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_month_to_date(
    root: str, tables: BillingTables, totals: str, checkpoint: str, policy: BillingPolicy = DEFAULT_POLICY, **options
) -> StreamingQuery:
    """Keep each PI's cost by month and project up to date while feeds arrive (see `read_month_to_date`).

    Every batch of files adds its own sums, under its batch id, to the table
    `totals`, so a batch that runs again after a stop replaces its sums.
    """
    classify = LineClassifier(tables, policy)
    return start_usage_stream(
        tables.spark, root, totals, checkpoint, summarise=lambda lines: month_to_date(classify(lines)), **options
    )


def read_month_to_date(spark: SparkSession, totals: str) -> DataFrame:
    """Lines and cost by month, PI and project of all files that have been taken in so far."""
    return added_up(spark.read.parquet(totals))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested usage table: one row per feed line, each exactly once."""
    return spark.read.parquet(table).select("source_file", "line_no", "feed_month", *S.USAGE_NAMES)
