"""The PI-keyed discounts: SU-type credit, new-PI credit and sponsor subsidy.

Budgets are worked out per PI before any pass, so the three passes run back
to back over one partitioning of the lines by (PI, ordered chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal, months_between_whole
from billforge.functions.text import append_code
from billforge.operators.allocate import BudgetPass, _key_struct
from billforge.schema import MONEY



def _zero():
    return F.lit(0).cast(MONEY)


def su_credit_lines(usage: DataFrame, pi_policy_split: DataFrame, col: str = "_su_elig") -> DataFrame:
    """Mark lines whose (PI, SU type) is exempt, billable or not."""
    pairs = (
        pi_policy_split.filter(~F.col("nonbillable"))
        .select(F.col("username").alias("_ex_pi"), F.col("su_type").alias("_ex_type"))
        .distinct()
        .withColumn("_ex", F.lit(True))
    )
    d = usage.join(pairs, (F.col("pi") == F.col("_ex_pi")) & (F.col("su_type") == F.col("_ex_type")), "left")
    return d.withColumn(col, F.coalesce(F.col("_ex"), F.lit(False))).drop("_ex_pi", "_ex_type", "_ex")


def pi_age(lines: DataFrame, credit_ledger: DataFrame, month: str) -> DataFrame:
    """(pi, first_invoice_month, age) for every distinct named PI of the month.

    age is the whole-month difference between the month and the ledger's first
    month, 0 when the PI has no entry and negative for a future first month.
    """
    pis = lines.select("pi").filter(F.col("pi").isNotNull()).distinct()
    led = credit_ledger.select(F.col("pi").alias("_lpi"), F.col("first_invoice_month"))
    d = pis.join(led, F.col("pi") == F.col("_lpi"), "left")
    age = months_between_whole(month_literal(month), month_date(F.col("first_invoice_month")))
    return d.select(
        "pi",
        "first_invoice_month",
        F.when(F.col("_lpi").isNull(), F.lit(0)).otherwise(age).cast("int").alias("age"),
    )


def pi_roster(lines: DataFrame, eligible_col: str = "credit_eligible") -> DataFrame:
    """(pi, has_eligible) for every distinct named PI of the month."""
    return (
        lines.filter(F.col("pi").isNotNull())
        .groupBy("pi")
        .agg(F.bool_or(F.coalesce(F.col(eligible_col), F.lit(False))).alias("has_eligible"))
    )


def pi_budgets(
    lines: DataFrame,
    credit_ledger: DataFrame,
    month: str,
    new_pi_credit: str,
) -> DataFrame:
    """Per named PI: SU-credit budget, new-PI budget, age, ledger entry, number of lines, and whether any is `_prepaid`.

    SU credit: the total cost of the PI's exempt lines. New-PI credit: the
    month's credit amount at age 0 with an eligible line, the ledger's initial
    credits less first-month use at age 1, none otherwise.
    """
    per_pi = (
        lines.filter(F.col("pi").isNotNull())
        .groupBy("pi")
        .agg(
            F.sum(F.when(F.col("_su_elig"), F.col("cost"))).alias("_b_su"),
            F.bool_or(F.col("credit_eligible")).alias("has_eligible"),
            F.count(F.lit(1)).alias("lines"),
            F.bool_or("_prepaid").alias("prepaid"),
        )
    )
    age = pi_age(lines, credit_ledger, month)
    led = credit_ledger.select(
        F.col("pi").alias("_lpi"), F.col("initial_credits").alias("_init"), F.col("used_1").alias("_used1"),
        F.col("used_2").alias("_used2"),
    )
    d = per_pi.join(age, "pi", "left").join(led, F.col("pi") == F.col("_lpi"), "left")
    b_new = (
        F.when((F.col("age") == 0) & F.col("has_eligible"), F.lit(new_pi_credit).cast(MONEY))
        .when(F.col("age") == 1, (F.col("_init") - F.col("_used1")).cast(MONEY))
    )
    return d.select(
        "pi",
        F.col("_b_su").cast(MONEY).alias("_b_su"),
        b_new.alias("_b_new"),
        "age",
        "has_eligible",
        "first_invoice_month",
        F.col("_init").alias("ledger_initial"),
        F.col("_used1").alias("ledger_used_1"),
        F.col("_used2").alias("ledger_used_2"),
        "lines",
        "prepaid",
    )


def _spend(
    d: DataFrame,
    key: str,
    budget: Column,
    eligible: Column,
    order,
    chunk: str | None,
    prefix: str,
    spend=None,
) -> DataFrame:
    """One pass: b is pi_balance before the pass.

    `spend(local, budget_pass)` may replace the default join of the pass's
    per-chunk summary, for instance to store the summary first.
    """
    d, k, made_key = _key_struct(d, key)
    bp = BudgetPass(k, chunk, budget, F.col("pi_balance"), order, eligible, f"{prefix}_touched", f"{prefix}_applied")
    out = spend(bp.local(d), bp) if spend is not None else bp.spend(d)
    return out.drop("_k") if made_key else out


def apply_credit_pass(
    d: DataFrame, key: str, budget: Column, eligible: Column, order, chunk: str | None, prefix: str, code: str,
    spend=None,
) -> DataFrame:
    """Spend a credit: adds to credit, lowers both balances, appends the code."""
    d = _spend(d, key, budget, eligible, order, chunk, prefix, spend)
    t, a = F.col(f"{prefix}_touched"), F.col(f"{prefix}_applied")
    return d.withColumns(
        {
            "credit": F.when(t, (F.coalesce(F.col("credit"), _zero()) + a).cast(MONEY)).otherwise(F.col("credit")),
            "balance": F.when(t, (F.col("balance") - a).cast(MONEY)).otherwise(F.col("balance")),
            "pi_balance": F.when(t, (F.col("pi_balance") - a).cast(MONEY)).otherwise(F.col("pi_balance")),
            "credit_code": F.when(t, append_code(F.col("credit_code"), code)).otherwise(F.col("credit_code")),
        }
    )


def apply_subsidy_pass(
    d: DataFrame, key: str, budget: Column, eligible: Column, order, chunk: str | None, spend=None
) -> DataFrame:
    """Spend the subsidy: adds to subsidy and lowers only pi_balance; no code."""
    d = _spend(d, key, budget, eligible, order, chunk, "_sub", spend)
    t, a = F.col("_sub_touched"), F.col("_sub_applied")
    return d.withColumns(
        {
            "subsidy": F.when(t, (F.coalesce(F.col("subsidy"), _zero()) + a).cast(MONEY)).otherwise(F.col("subsidy")),
            "pi_balance": F.when(t, (F.col("pi_balance") - a).cast(MONEY)).otherwise(F.col("pi_balance")),
        }
    )
