"""Load the billing tables of one folder, each with a declared schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billforge import schema as S
from billforge.sources.usage import MissingColumnsError

TABLE_SCHEMAS = {
    "usage_lines": S.USAGE_TABLE_SCHEMA,
    "allocation_registry": S.REGISTRY_SCHEMA,
    "pi_aliases": S.ALIAS_LINES_SCHEMA,
    "institutions": S.INSTITUTIONS_SCHEMA,
    "pi_policy": S.PI_POLICY_SCHEMA,
    "project_rules": S.PROJECT_RULES_SCHEMA,
    "credit_ledger": S.CREDIT_LEDGER_SCHEMA,
    "prepay_contacts": S.PREPAY_CONTACTS_SCHEMA,
    "prepay_projects": S.PREPAY_PROJECTS_SCHEMA,
    "prepay_credits": S.PREPAY_CREDITS_SCHEMA,
    "prepay_debits": S.PREPAY_DEBITS_SCHEMA,
    "rates": S.RATES_SCHEMA,
}


class MissingInputError(RuntimeError):
    """A required input table or ledger could not be read."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `{folder}/{name}.parquet` with its declared schema.

    Fails if the table is absent, and names every declared column it lacks,
    which the declared schema alone would read as NULL.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        present = spark.read.parquet(path).columns
    except Exception as exc:  # AnalysisException for a missing path
        raise MissingInputError(f"cannot read {name} at {path}: {exc}") from exc
    missing = [c for c in TABLE_SCHEMAS[name].names if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} is missing required columns: " + ", ".join(missing))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class BillingTables:
    """Inputs of a billing month, each read when it is first used.

    The credit ledger and the prepaid groups' debits are the state carried
    between months.
    """

    #: Attribute and name of each table.
    NAMES = {
        "usage": "usage_lines",
        "registry": "allocation_registry",
        "aliases": "pi_aliases",
        "institutions": "institutions",
        "pi_policy": "pi_policy",
        "project_rules": "project_rules",
        "credit_ledger": "credit_ledger",
        "prepay_contacts": "prepay_contacts",
        "prepay_projects": "prepay_projects",
        "prepay_credits": "prepay_credits",
        "prepay_debits": "prepay_debits",
        "rates": "rates",
    }

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame], **given: DataFrame):
        self.spark = spark
        self._read = read
        self.__dict__.update(given)

    def __getattr__(self, attribute: str) -> DataFrame:
        if attribute not in self.NAMES:
            raise AttributeError(attribute)
        table = self._read(self.NAMES[attribute])
        self.__dict__[attribute] = table
        return table

    def _with(self, **changed: DataFrame) -> "BillingTables":
        known = {name: table for name, table in self.__dict__.items() if name in self.NAMES}
        return BillingTables(self.spark, self._read, **(known | changed))

    def with_ledgers(self, credit_ledger: DataFrame, prepay_debits: DataFrame) -> "BillingTables":
        return self._with(credit_ledger=credit_ledger, prepay_debits=prepay_debits)

    def with_usage(self, usage: DataFrame) -> "BillingTables":
        return self._with(usage=usage)


def load_tables(spark: SparkSession, folder: str) -> BillingTables:
    """All billing inputs of `folder`, one Parquet table each."""
    return BillingTables(spark, lambda name: read_table(spark, folder, name))
