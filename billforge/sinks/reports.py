"""Write reports as CSV with a header, named by report and month, and publish them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge import schema as S
from billforge.functions.text import plain_text
from billforge.operators.allocate import ordered_position
from billforge.sources.usage import ORDER, with_order

# Records that one task sorts and writes as a part of a report.
PART_RECORDS = 250_000

# File names of the monthly reports.
REPORT_FILES = {
    "report_billable": "billable",
    "report_nonbillable": "nonbillable",
    "report_consolidated": "consolidated",
    "report_sponsor": "sponsor",
    "report_vendor": "vendor",
    "report_unmanaged_prepay": "unmanaged prepay",
    "report_prepay_credits": "prepay credits",
    "report_test_cluster": "test cluster",
}


def _cell(c: Column, kind: T.DataType) -> Column:
    """A value as text: decimals in plain form with their scale, NULL as ''."""
    text = plain_text(c) if isinstance(kind, T.DecimalType) and kind.scale else c.cast("string")
    return F.coalesce(text, F.lit(""))


def _csv_line(fields: list[Column]) -> Column:
    """Comma-separated fields; those with a comma, double quote or line break are quoted."""
    quoted = F.lit('"')
    return F.concat_ws(
        ",",
        *[
            F.when(c.rlike(r'[,"\n\r]'), F.concat(quoted, F.replace(c, quoted, F.lit('""')), quoted)).otherwise(c)
            for c in fields
        ],
    )


def _records(report: DataFrame, headers: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """The report as CSV records (`text`): the header, a record for each row, and what the rows are sorted by.

    That is the input order when the report carries the order columns, then
    the text.
    """
    names = {**S.HEADERS, **(headers or {})}
    order = [c for c in ORDER if c in report.columns]
    cols = [c for c in report.columns if c not in ORDER]
    rows = report.select(*order, _csv_line([_cell(F.col(c), report.schema[c].dataType) for c in cols]).alias("text"))
    head = report.sparkSession.range(0, 1, 1, 1).select(_csv_line([F.lit(names.get(c, c)) for c in cols]).alias("text"))
    return head, rows, [*order, "text"]


def in_ranges(lines: DataFrame) -> DataFrame:
    """The lines with their order columns, dealt out by ranges of the input order.

    Reports that pick some of these lines find them in the right partitions
    and only sort within each (see `publish_report`).
    """
    return with_order(lines).repartitionByRange(max(1, -(-lines.count() // PART_RECORDS)), *ORDER)


def write_report(
    report: DataFrame,
    folder: str,
    name: str,
    month: str,
    headers: dict[str, str] | None = None,
) -> str:
    """Write `{folder}/{name} {month}.csv` and return its path.

    The path holds sorted parts, written in parallel, which make one CSV file
    when read by name: one header, also for an empty report, then the rows.
    """
    target = f"{folder.rstrip('/')}/{name} {month}.csv"
    head, rows, keys = _records(report, headers)
    head.unionByName(rows.orderBy(*keys).select("text")).write.mode("overwrite").text(target)
    return target


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written report as (line, text), numbered from 1 in the order of its parts."""
    raw = spark.read.text(path).select(
        F.col("value").alias("text"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rowid"),
    )
    return ordered_position(raw, None, ["_block", "_rowid"], chunk="_block", position_col="line").select(
        "line", "text"
    )


def publish_report(
    report: DataFrame,
    root: str,
    name: str,
    month: str,
    run_id: str,
    headers: dict[str, str] | None = None,
    dealt: bool = False,
) -> tuple[list[tuple[str, str]], int]:
    """Write the current copy `reports/M/{name} M.csv` and the archive copy
    `reports/M/archive/{name} M {run_id}.csv`; returns both and the row count.

    Publishing again with the same run id replaces both; another run id adds
    one archive copy. The report is computed once for both copies, and written
    in parts of some PART_RECORDS records. `dealt` says that its rows already
    lie in ranges of the input order (see `in_ranges`).
    """
    month_dir = f"{root.rstrip('/')}/reports/{month}"
    copies = [
        ("current", f"{month_dir}/{name} {month}.csv"),
        ("archive", f"{month_dir}/archive/{name} {month} {run_id}.csv"),
    ]
    head, records, keys = _records(report, headers)
    records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = records.count()
        ranges = records if dealt else records.repartitionByRange(max(1, -(-rows // PART_RECORDS)), *keys)
        text = head.unionByName(ranges.sortWithinPartitions(*keys).select("text"))
        for _, path in copies:
            text.write.mode("overwrite").text(path)
    finally:
        records.unpersist()
    return copies, rows
