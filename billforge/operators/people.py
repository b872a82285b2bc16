"""People who are billed under several names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_text
from billforge.schema import MONEY


def plain_name(c: Column) -> Column:
    """A name in lower case without white space around it."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def people(alias_lines: DataFrame) -> DataFrame:
    """(name, person): all names that lines of the alias file link, however many lines lie between.

    A person is called by the smallest of the names. Every round gives a name
    the smallest person on any of its lines, and then that person's own, which
    shortens long chains; both minima are combined before the shuffle, so a
    name on very many lines is no burden.
    """
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), ",", -1)
    listed = alias_lines.select("line_no", F.explode(fields).alias("name")).select("line_no", plain_name(F.col("name")).alias("name"))
    listed = listed.filter(F.col("name") != "").distinct().checkpoint()
    found = listed.select("name", F.col("name").alias("person")).distinct()
    while True:
        lowest = listed.join(found, "name").groupBy("line_no").agg(F.min("person").alias("person"))
        near = listed.join(lowest, "line_no").groupBy("name").agg(F.min("person").alias("near"))
        own = near.select(F.col("name").alias("near"), F.col("near").alias("person"))
        step = near.join(own, "near").select("name", "person").checkpoint()
        if step.join(found, ["name", "person"], "left_anti").isEmpty():
            return step
        found = step


def repeat_credits(credit_ledger: DataFrame, alias_lines: DataFrame) -> DataFrame:
    """Ledger entries of people who spent the new-PI credit under two names or more.

    `repeat` is false for a person's first entry, by month and then by name.
    """
    used = (F.coalesce("used_1", F.lit(0)) + F.coalesce("used_2", F.lit(0))).cast(MONEY)
    month = F.coalesce(month_text(month_date(F.col("first_invoice_month"))), F.col("first_invoice_month"))
    spent = credit_ledger.select("pi", month.alias("first_invoice_month"), used.alias("used"), plain_name(F.col("pi")).alias("name"))
    mine = Window.partitionBy("person")
    return (
        spent.filter(F.col("used") > 0).join(people(alias_lines), "name")
        .withColumn("_entries", F.count("*").over(mine))
        .withColumn("repeat", F.row_number().over(mine.orderBy("first_invoice_month", "pi")) > 1)
        .filter(F.col("_entries") > 1)
        .select("pi", "person", "first_invoice_month", "used", "repeat")
    )
