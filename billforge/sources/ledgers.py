"""Typed reads of the two ledgers and the prepay tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.months import month_date
from billforge.functions.text import yes_flag
from billforge.schema import MONEY


def read_credit_ledger(ledger: DataFrame) -> DataFrame:
    """The new-PI credit ledger with first-of-month dates and money columns."""
    return ledger.select(
        "pi",
        month_date(F.col("first_invoice_month")).alias("first_invoice_month"),
        F.col("initial_credits").cast(MONEY).alias("initial_credits"),
        F.col("used_1").cast(MONEY).alias("used_1"),
        F.col("used_2").cast(MONEY).alias("used_2"),
    )


def read_prepay_tables(
    credits: DataFrame, debits: DataFrame, projects: DataFrame, contacts: DataFrame
) -> DataFrame:
    """The four prepay tables as one typed table of entries, tagged by kind."""
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("date")
    null_m = F.lit(None).cast(MONEY)
    null_b = F.lit(None).cast("boolean")
    null_l = F.lit(None).cast("long")
    c = credits.select(
        F.lit("credit").alias("kind"), "group_name", month_date(F.col("month")).alias("month"),
        null_d.alias("end_month"), F.col("credit").cast(MONEY).alias("amount"), null_s.alias("project"),
        null_s.alias("contact_email"), null_b.alias("managed"), null_l.alias("line_no"),
    )
    d = debits.select(
        F.lit("debit").alias("kind"), "group_name", month_date(F.col("month")).alias("month"),
        null_d.alias("end_month"), F.col("debit").cast(MONEY).alias("amount"), null_s.alias("project"),
        null_s.alias("contact_email"), null_b.alias("managed"), F.col("line_no").cast("long"),
    )
    p = projects.select(
        F.lit("membership").alias("kind"), "group_name", month_date(F.col("start_date")).alias("month"),
        month_date(F.col("end_date")).alias("end_month"), null_m.alias("amount"), "project",
        null_s.alias("contact_email"), null_b.alias("managed"), null_l.alias("line_no"),
    )
    k = contacts.select(
        F.lit("contact").alias("kind"), "group_name", null_d.alias("month"), null_d.alias("end_month"),
        null_m.alias("amount"), null_s.alias("project"), "contact_email",
        yes_flag(F.col("managed")).alias("managed"), F.col("line_no").cast("long"),
    )
    return c.unionByName(d).unionByName(p).unionByName(k)
