"""Ledger upserts: the state a closed month hands to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal, month_text, normalize_month
from billforge.schema import MONEY



def _zero():
    return F.lit(0).cast(MONEY)


def _month_out(c):
    """A ledger month written yyyy-MM; text that is not a month is kept."""
    return F.coalesce(month_text(month_date(c)), c)


def upsert_credit_ledger(
    ledger: DataFrame, budgets: DataFrame, spent: DataFrame, month: str, new_pi_credit: str
) -> DataFrame:
    """The new-PI credit ledger after the month.

    budgets: per named PI of the month (pi, age, has_eligible); spent: (pi,
    spent) what the new-PI pass applied. Age 0 without an eligible line gives
    (M, 0, 0, 0); age 0 with one (M, C, spent, 0), replacing any entry; age 1
    keeps the entry with used_2 = spent; older PIs and PIs absent from the
    month are unchanged.
    """
    m = normalize_month(month)
    roster = budgets.select("pi", "age", "has_eligible").join(
        spent.select(F.col("pi").alias("_spi"), "spent"), F.col("pi") == F.col("_spi"), "left"
    ).select(F.col("pi").alias("_rpi"), "age", "has_eligible", F.coalesce(F.col("spent"), _zero()).alias("_spent"))
    d = ledger.join(roster, F.col("pi") == F.col("_rpi"), "full_outer")
    pi = F.coalesce(F.col("pi"), F.col("_rpi"))
    age0 = F.col("_rpi").isNotNull() & (F.col("age") == 0)
    age1 = F.col("_rpi").isNotNull() & (F.col("age") == 1)
    with_credit = age0 & F.coalesce(F.col("has_eligible"), F.lit(False))
    c = F.lit(new_pi_credit).cast(MONEY)
    return d.select(
        pi.alias("pi"),
        F.when(age0, F.lit(m)).otherwise(_month_out(F.col("first_invoice_month"))).alias("first_invoice_month"),
        F.when(with_credit, c).when(age0, _zero()).otherwise(F.col("initial_credits")).cast(MONEY).alias("initial_credits"),
        F.when(with_credit, F.col("_spent")).when(age0, _zero()).otherwise(F.col("used_1")).cast(MONEY).alias("used_1"),
        F.when(age0, _zero()).when(age1, F.col("_spent")).otherwise(F.col("used_2")).cast(MONEY).alias("used_2"),
    )


def upsert_prepay_debits(
    debits: DataFrame, group_spent: DataFrame, month: str, clear_unspent: bool = False
) -> DataFrame:
    """The prepay debit table after the month.

    For each group that spent more than 0: rows dated in the month take the
    new total; with no such row one is added, numbered after all existing
    rows. Groups that spent 0 or less leave their rows, an old debit for the
    month included, as they are; with `clear_unspent` that old debit goes.
    """
    m = normalize_month(month)
    ml = month_literal(month)
    spending = group_spent.filter(F.col("spent") > 0).select(F.col("group_name").alias("_sg"), "spent")
    d = debits.join(
        spending,
        (F.col("group_name") == F.col("_sg")) & (month_date(F.col("month")) == ml),
        "left",
    )
    if clear_unspent:
        d = d.filter(F.col("_sg").isNotNull() | ~F.coalesce(month_date(F.col("month")) == ml, F.lit(False)))
    updated = d.select(
        "line_no",
        "month",
        "group_name",
        F.when(F.col("_sg").isNotNull(), F.col("spent")).otherwise(F.col("debit")).cast(MONEY).alias("debit"),
    )
    in_month = debits.filter(month_date(F.col("month")) == ml).select(F.col("group_name").alias("_hg")).distinct()
    new = spending.join(in_month, F.col("_sg") == F.col("_hg"), "left_anti")
    top = debits.agg(F.coalesce(F.max("line_no"), F.lit(0)).alias("_top")).withColumn("_one", F.lit(1))
    numbered = new.withColumn("_one", F.lit(1)).join(top, "_one").withColumn(
        "line_no", (F.col("_top") + F.row_number().over(Window.orderBy("_sg"))).cast("long")
    )
    added = numbered.select(
        "line_no", F.lit(m).alias("month"), F.col("_sg").alias("group_name"), F.col("spent").cast(MONEY).alias("debit")
    )
    return updated.unionByName(added)


def reconcile_ledgers(used: DataFrame, credit_ledger: DataFrame, debits: DataFrame) -> DataFrame:
    """Compare what the ledgers record with what billing lines received, where either is not zero.

    `used` has month, kind, key and used: the budgets that each closed month
    spent. A PI's used_1 belongs to its first invoice month and used_2 to the
    month after. Only months that `used` names are compared.
    """
    first = month_date("first_invoice_month")
    zero = _zero()

    def recorded(kind: str, rows: DataFrame, month, key: str, amount: str) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("kind"), month_text(month).alias("month"), F.col(key).alias("key"), zero.alias("spent"),
            F.coalesce(F.col(amount), zero).cast(MONEY).alias("recorded"),
        )

    entries = (
        used.filter(F.col("kind").isin("new_pi_credit", "prepay"))
        .select("kind", "month", "key", F.col("used").alias("spent"), zero.alias("recorded"))
        .unionByName(recorded("new_pi_credit", credit_ledger, first, "pi", "used_1"))
        .unionByName(recorded("new_pi_credit", credit_ledger, F.add_months(first, 1), "pi", "used_2"))
        .unionByName(recorded("prepay", debits, month_date("month"), "group_name", "debit"))
    )
    sums = entries.groupBy("kind", "month", "key").agg(
        F.sum("spent").cast(MONEY).alias("spent"), F.sum("recorded").cast(MONEY).alias("recorded")
    )
    return (
        sums.join(used.select("month").distinct(), "month", "left_semi")
        .filter((F.col("spent") != 0) | (F.col("recorded") != 0))
        .select("kind", "month", "key", "spent", "recorded", (F.col("recorded") - F.col("spent")).cast(MONEY).alias("difference"))
    )
