"""Usage feeds: typed scans, the month's lines in input order, conformance.

A month's usage arrives as one CSV per service feed. The input order of a
month's lines, which decides which line a budget reaches first, is the feed's
rank in the policy's feed list, then the line number within the file.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge import schema as S
from billforge.functions.months import normalize_month
from billforge.operators.allocate import ordered_position
from billforge.policy import DEFAULT_POLICY, BillingPolicy

# Quoted empty fields are read as this marker and turned back into '', so an
# empty string stays distinct from an absent (NULL) field.
_EMPTY_MARK = "\u0001"

# Feed files whose headers are read at the same time.
HEADER_READS = 32


class MissingColumnsError(ValueError):
    """Usage lacks required columns; the message names every missing one."""


def feed_name(source_file: Column) -> Column:
    """Feed name of a file `.../{feed} {month}.csv`."""
    base = F.substring_index(source_file, "/", -1)
    last = F.substring_index(base, " ", -1)
    named = base.contains(" ") & last.endswith(".csv")
    return F.when(named, F.left(base, F.length(base) - F.length(last) - 1)).otherwise(F.lit(""))


def feed_rank(source_file: Column, policy: BillingPolicy = DEFAULT_POLICY) -> Column:
    """Position (0-based) of the file's feed in the policy's feed list; NULL if unlisted."""
    names = F.array(*[F.lit(n) for n in policy.feed_names])
    pos = F.array_position(names, feed_name(source_file))
    return F.when(pos > 0, (pos - 1).cast("int"))


def with_order(usage: DataFrame, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add `feed_rank` and `_rank` (unlisted feeds sort last) for ordering."""
    if "feed_rank" not in usage.columns:
        usage = usage.withColumn("feed_rank", feed_rank(F.col("source_file"), policy))
    return usage.withColumn("_rank", F.coalesce(F.col("feed_rank"), F.lit(len(policy.feed_names))))


# Input order of a month's lines.
ORDER = ["_rank", "source_file", "line_no"]


def month_lines(usage: DataFrame, month: str, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The lines of the month's feeds (by feed folder, never by invoice_month)."""
    m = normalize_month(month)
    return with_order(usage.filter(F.col("feed_month") == F.lit(m)), policy)


def feed_files(spark: SparkSession, root: str, month: str | None = None) -> list[str]:
    """Usage feed files under `{root}/usage/{month}/feeds/`, all months when None, sorted."""
    from billforge.sinks import files

    base = f"{root.rstrip('/')}/usage"
    months = [normalize_month(month)] if month else [p.rsplit("/", 1)[-1] for p in files.list_dirs(spark, base)]
    out = []
    for m in months:
        out += [p for p in files.list_files(spark, f"{base}/{m}/feeds") if p.endswith(".csv")]
    return sorted(out)


def read_usage_csv(
    spark: SparkSession,
    paths: Sequence[str],
    root: str | None = None,
    policy: BillingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Typed scan of usage CSV feeds: header, '|' quote, declared schema.

    Files are read on their own header, so columns are matched by name and a
    column a feed lacks is NULL (files sharing a header are read together);
    required columns that every feed lacks fail the scan, which names them.
    source_file is the path relative to `root` (the whole path when root is
    None); line_no counts the file's lines with the header as line 1;
    feed_month is the month folder `.../{month}/feeds/`. Nothing is trimmed,
    and a quoted empty field stays ''.
    """
    from billforge.sinks import files

    if not paths:
        raise ValueError("no usage feed files given")
    with ThreadPoolExecutor(HEADER_READS) as pool:  # opening files is waiting, mostly
        headers = list(pool.map(lambda path: tuple(_split_header(files.first_line(spark, path))), paths))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(paths, headers, strict=True):
        by_header.setdefault(header, []).append(path)
    frames = [_read_feeds(spark, list(ps), list(h)) for h, ps in by_header.items()]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other, allowMissingColumns=True)
    df = df.withColumn("_path", F.expr("try_url_decode(_path)"))
    if root is not None:
        prefix = root.rstrip("/") + "/"
        rel = F.when(
            F.col("_path").contains(prefix),
            F.substring_index(F.col("_path"), prefix, -1),
        ).otherwise(F.col("_path"))
    else:
        rel = F.col("_path")
    df = df.withColumn("source_file", rel)
    df = with_line_numbers(df)
    df = df.withColumn("feed_month", F.regexp_extract(F.col("source_file"), r"([^/]+)/feeds/[^/]*$", 1))
    df = df.withColumn("feed_rank", feed_rank(F.col("source_file"), policy))
    require_usage_columns(df)
    internal = {"source_file", "line_no", "feed_month", "feed_rank", "_path", "_block", "_rowid"}
    extras = [c for c in df.columns if c not in set(S.USAGE_NAMES) | internal]
    return df.select("source_file", "line_no", "feed_month", "feed_rank", *S.USAGE_NAMES, *extras)


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Add `line_no`, which counts the lines of each `source_file` with the header as line 1.

    A task reads a block of a file from start to end, so `_rowid` rises by one
    from row to row of a `_block`. The number of a row follows from the first
    id of its block and the length of the blocks before it. These come from one
    row for each block, which is sent to the lines; the lines stay where they
    were read.
    """
    blocks = rows.groupBy("source_file", "_block").agg(F.min("_rowid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 2
    blocks = blocks.select("source_file", "_block", shift.alias("_shift"))
    d = rows.join(F.broadcast(blocks), ["source_file", "_block"])
    return d.withColumn("line_no", (F.col("_rowid") + F.col("_shift")).cast("long")).drop("_shift")


def _split_header(line: str) -> list[str]:
    """Header fields of a '|'-quoted CSV line."""
    import csv

    return next(csv.reader([line.rstrip("\r\n")], delimiter=",", quotechar="|"))


def feed_reader(spark: SparkSession, header: list[str], streaming: bool = False):
    """A CSV reader for feeds with this header: every field read as text."""
    fields = [T.StructField(h, T.StringType()) for h in header]
    r = spark.readStream if streaming else spark.read
    return (
        r.schema(T.StructType(fields))
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", "|")
        .option("escape", "|")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def typed_feed_columns(header: list[str]) -> list[Column]:
    """Feed columns under their billing names and types; '' restored from its marker."""
    by_header = {h: n for n, _, h in S.USAGE_COLUMNS}
    cols = []
    for h in header:
        name = by_header.get(h, h)
        raw = F.col(f"`{h}`")
        text = F.when(raw == F.lit(_EMPTY_MARK), F.lit("")).otherwise(raw)
        dtype = S.TYPES.get(name, T.StringType())
        cols.append((text if dtype == T.StringType() else text.cast(dtype)).alias(name))
    return cols


def _read_feeds(spark: SparkSession, paths: list[str], header: list[str]) -> DataFrame:
    raw = feed_reader(spark, header).csv(paths)
    return raw.select(
        *typed_feed_columns(header),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rowid"),
    )


def require_usage_columns(usage: DataFrame) -> None:
    """Fail naming every usage column that is missing."""
    missing = [c for c in S.USAGE_NAMES if c not in usage.columns]
    if missing:
        raise MissingColumnsError("usage is missing required columns: " + ", ".join(missing))


def conform_usage(usage: DataFrame) -> DataFrame:
    """Require the 13 usage columns and cast them to their billing types.

    Fails naming every missing column. Text columns are left as they are (no
    trimming; '' is not NULL); extra columns pass through unchanged.
    """
    require_usage_columns(usage)
    return usage.withColumns({c: F.col(c).cast(S.TYPES[c]) for c in S.USAGE_NAMES})


def read_month_feeds(usage: DataFrame, month: str, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The month's listed feed files in rank order, with their data line counts."""
    m = normalize_month(month)
    lines = month_lines(usage, m, policy)
    expected = F.concat(F.lit(f"usage/{m}/feeds/"), F.col("_feed"), F.lit(f" {m}.csv"))
    return (
        lines.filter(F.col("feed_rank").isNotNull())
        .groupBy("feed_rank", "source_file")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("_feed", F.element_at(F.array(*[F.lit(n) for n in policy.feed_names]), F.col("feed_rank") + 1))
        .filter(F.col("source_file") == expected)
        .select(F.col("feed_rank").cast("int"), "source_file", F.col("lines").cast("long"))
    )


def union_feeds(usage: DataFrame, month: str, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The month's lines as one table with row_seq 1..n in input order.

    The numbering is done chunk by chunk (see `ordered_position`), so it never
    runs in a single task.
    """
    lines = month_lines(usage, month, policy)
    lines = lines.withColumn(
        "_chunk",
        F.struct(F.col("_rank"), F.col("source_file"), F.floor(F.col("line_no") / F.lit(policy.chunk_lines))),
    )
    seq = ordered_position(lines, None, ORDER, chunk="_chunk", position_col="row_seq")
    return seq.select("row_seq", "source_file", "line_no", *S.USAGE_NAMES)
