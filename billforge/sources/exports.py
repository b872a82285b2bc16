"""Billing inputs as the files that other systems export: registry JSON, alias text, ledger CSVs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge import schema as S
from billforge.operators.allocate import ordered_position, ordered_sum
from billforge.sinks import files
from billforge.sources.tables import BillingTables, MissingInputError, read_table
from billforge.sources.usage import MissingColumnsError, feed_files, read_usage_csv

# Field texts that mean "no value" in exported CSV files, quoted or not.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

# One record of the registry export.
REGISTRY_RECORD = T.StructType(
    [T.StructField("id", T.LongType()), *[f for f in S.REGISTRY_SCHEMA if f.name not in ("record_id", "export_pos")]]
)

# Tables that come as a CSV file with a header, and their schemas.
CSV_TABLES = {
    "credit_ledger": S.CREDIT_LEDGER_SCHEMA,
    "prepay_contacts": S.PREPAY_CONTACTS_SCHEMA,
    "prepay_projects": S.PREPAY_PROJECTS_SCHEMA,
    "prepay_credits": S.PREPAY_CREDITS_SCHEMA,
    "prepay_debits": S.PREPAY_DEBITS_SCHEMA,
}


def without_null_texts(c: Column) -> Column:
    """A text field, NULL where it holds one of NULL_TEXTS."""
    return F.when(~c.isin(*NULL_TEXTS), c)


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """A text file cut at `separator`, with columns that keep the order of the pieces."""
    return spark.read.option("lineSep", separator).text(path).select(
        F.col("value"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rowid"),
    )


def read_registry_export(spark: SparkSession, path: str) -> DataFrame:
    """The records of a JSON array of any size, as the registry table; `export_pos` counts them from 0.

    The file is cut at every opening brace, which Spark does in parallel. A
    record begins at a brace that is outside of strings and inside of the
    array alone. Whether a brace is outside of strings follows from the
    quotes before it, and how deep it is from the brackets before it: both are
    running sums over the pieces. Line breaks may stand anywhere.
    """
    order, quote = ["_block", "_rowid"], F.lit('"')
    pieces = _pieces(spark, path, "{").withColumn("_plain", F.regexp_replace("value", r"(?s)\\.", ""))  # without escaped characters
    pieces = ordered_sum(pieces, order, "_block", F.length("_plain") - F.length(F.replace("_plain", quote)), "_quotes")
    pieces = pieces.withColumn("_inside", F.col("_quotes") % 2 == 1)
    bare = F.regexp_replace(F.concat(F.when(F.col("_inside"), quote).otherwise(F.lit("")), F.col("_plain")), r'"[^"]*("|$)', "")
    brackets = F.length(F.regexp_replace(bare, r"[^\[]", "")) - F.length(F.regexp_replace(bare, r"[^\]}]", ""))
    pieces = ordered_sum(pieces, order, "_block", F.when(F.col("_inside"), 0).otherwise(1) + brackets, "_depth")
    # The text before the first brace counts as if it had one too, so the array alone is two deep.
    pieces = pieces.withColumn("_begins", F.when(~F.col("_inside") & (F.col("_depth") == 2), 1).otherwise(0))
    pieces = ordered_sum(pieces, order, "_block", F.col("_begins"), "_earlier")
    numbered = pieces.select((F.col("_earlier") + F.col("_begins") - 1).alias("export_pos"), *order, "value").where("export_pos >= 0")
    texts = F.transform(F.array_sort(F.collect_list(F.struct(*order, "value"))), lambda p: F.concat(F.lit("{"), p["value"]))
    record = F.from_json(F.regexp_replace(F.array_join(texts, ""), r"[\s,\]]+$", ""), REGISTRY_RECORD, {"mode": "FAILFAST"})
    return (
        numbered.groupBy("export_pos").agg(record.alias("r"))
        .select(F.col("r.id").alias("record_id"), F.col("export_pos").cast("long"), "r.project", "r.resource", "r.attributes")
    )


def read_alias_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the alias file as they are, numbered from 1."""
    lines = _pieces(spark, path, "\n").withColumnRenamed("value", "line")
    return ordered_position(lines, None, ["_block", "_rowid"], chunk="_block", position_col="line_no").select("line_no", "line")


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header, typed by `schema`; columns go by name and others are left out.

    Every column that the file lacks is named in the error. A `line_no` of the
    schema is the file's own line number, the header being line 1. Texts are
    not trimmed, and those in NULL_TEXTS are NULL. A record takes one line.
    """
    try:
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    except Exception as missing:  # AnalysisException for a missing path
        raise MissingInputError(f"cannot read {path}: {missing}") from missing
    lacking = [f.name for f in schema if f.name != "line_no" and f.name not in raw.columns]
    if lacking:
        raise MissingColumnsError(f"{path} is missing required columns: " + ", ".join(lacking))
    fields = [without_null_texts(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema if f.name != "line_no"]
    if "line_no" not in schema.names:
        return raw.select(*fields)
    placed = raw.select(
        *fields, F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rowid")
    )
    placed = ordered_position(placed, None, ["_block", "_rowid"], chunk="_block", position_col="_pos")
    return placed.withColumn("line_no", F.col("_pos") + 1).select(*schema.names)


def load_exports(spark: SparkSession, folder: str, tables: str, month: str) -> BillingTables:
    """The inputs of one month from exported files, and policy, rules, institutions and rates from tables.

    `folder` holds `usage/{month}/feeds/*.csv`, `allocation_registry.json`,
    `pi_aliases.csv` and a CSV file for each entry of CSV_TABLES; `tables`
    holds the Parquet tables.
    """
    root = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        if name == "usage_lines":
            usage = read_usage_csv(spark, feed_files(spark, root, month), root=root)
            texts = [n for n in S.USAGE_NAMES if S.TYPES[n] == T.StringType()]
            return usage.withColumns({n: without_null_texts(F.col(n)) for n in texts})
        if name == "allocation_registry":
            return read_registry_export(spark, f"{root}/{name}.json")
        if name == "pi_aliases":
            return read_alias_lines(spark, f"{root}/{name}.csv")
        if name in CSV_TABLES:
            return read_headed_csv(spark, f"{root}/{name}.csv", CSV_TABLES[name])
        return read_table(spark, tables, name)

    return BillingTables(spark, read)


def write_headed_csv(table: DataFrame, path: str) -> str:
    """Write a ledger as a new CSV file that `read_headed_csv` reads; an existing one stays, and stops the write.

    Rows go by `line_no` where they have one, else by their columns. The path
    holds sorted parts, each with the header.
    """
    order = ["line_no"] if "line_no" in table.columns else table.columns
    table.orderBy(*order).drop("line_no").write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    return path
