"""Prepaid groups: memberships, opening balances, tagging and the drawdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal, month_text, normalize_month
from billforge.functions.text import yes_flag
from billforge.operators.allocate import BudgetPass, _key_struct
from billforge.operators.classify import payable
from billforge.operators.enrich import institution_by_email
from billforge.schema import MONEY



def _zero():
    return F.lit(0).cast(MONEY)


def active_memberships(prepay_projects: DataFrame, month: str) -> DataFrame:
    """Distinct (group_name, project) with start <= month <= end, as months."""
    m = month_literal(month)
    return (
        prepay_projects.filter((month_date(F.col("start_date")) <= m) & (m <= month_date(F.col("end_date"))))
        .select("group_name", "project")
        .distinct()
    )


def prepay_opening_balance(
    contacts: DataFrame, credits: DataFrame, debits: DataFrame, month: str
) -> DataFrame:
    """Per contact group: credits dated up to the month less debits dated before it.

    Debits dated in the month itself (left by an earlier run of it) do not count.
    """
    m = month_literal(month)
    c = credits.filter(month_date(F.col("month")) <= m).select("group_name", F.col("credit").cast(MONEY).alias("amt"))
    d = debits.filter(month_date(F.col("month")) < m).select("group_name", (-F.col("debit")).cast(MONEY).alias("amt"))
    sums = c.unionByName(d).groupBy("group_name").agg(F.sum("amt").alias("_s"))
    groups = contacts.select("group_name").distinct()
    return groups.join(sums, "group_name", "left").select(
        "group_name", F.coalesce(F.col("_s"), _zero()).cast(MONEY).alias("opening")
    )


def project_groups(memberships: DataFrame, contacts: DataFrame, domains: DataFrame) -> DataFrame:
    """Per project: the group of its active memberships whose contact is last in the contact list.

    Gives group_name, contact_email, group_institution (by the contact's
    e-mail domain, '' when unmatched) and group_managed.
    """
    con = contacts.select(
        F.col("group_name").alias("_g"), "contact_email", "managed", F.col("line_no").alias("_ln")
    )
    pick = (
        memberships.join(con, F.col("group_name") == F.col("_g"), "inner")
        .groupBy("project")
        .agg(F.max_by(F.struct("group_name", "contact_email", "managed"), F.struct("_ln", "group_name")).alias("g"))
        .select("project", "g.group_name", "g.contact_email", yes_flag(F.col("g.managed")).alias("group_managed"))
    )
    inst = institution_by_email(pick.select(F.col("contact_email").alias("email")), domains)
    return pick.join(inst, F.col("contact_email") == F.col("email"), "left").select(
        "project",
        "group_name",
        "contact_email",
        F.coalesce(F.col("institution"), F.lit("")).alias("group_institution"),
        "group_managed",
    )


def attach_prepay_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Tag lines of prepaid projects with their group and redirect the invoice e-mail."""
    g = groups.select(
        F.col("project").alias("_p"),
        F.col("group_name").alias("_gn"),
        F.col("contact_email").alias("_ge"),
        F.col("group_institution").alias("_gi"),
        F.col("group_managed").alias("_gm"),
    )
    d = lines.join(g, F.col("project") == F.col("_p"), "left")
    hit = F.col("_p").isNotNull()
    return d.withColumns(
        {
            "group_name": F.when(hit, F.col("_gn")).otherwise(F.col("group_name")),
            "invoice_email": F.when(hit, F.col("_ge")).otherwise(F.col("invoice_email")),
            "group_institution": F.when(hit, F.col("_gi")).otherwise(F.col("group_institution")),
            "group_managed": F.when(hit, F.col("_gm")).otherwise(F.col("group_managed")),
        }
    ).drop("_p", "_gn", "_ge", "_gi", "_gm")


def apply_prepayments(
    lines: DataFrame, opening: DataFrame, order, chunk: str | None, prefix: str = "_pp", spend=None,
    eligible: Column | None = None, keep=None,
) -> DataFrame:
    """Draw each group's opening balance across its lines: all of them, or the `eligible` ones.

    Lines without a group bypass the window entirely, so the many lines with
    no group never pile into one partition. Every line of a group gets the
    group's balance after the drawdown. `keep` may store the grouped lines,
    which are read several times, and return the stored copy.
    """
    op = opening.select(F.col("group_name").alias("_og"), F.col("opening").alias("_open"))
    grouped = lines.filter(F.col("group_name").isNotNull()).join(op, F.col("group_name") == F.col("_og"), "left")
    grouped, k, made_key = _key_struct(grouped, "group_name")
    grouped = keep(grouped) if keep is not None else grouped
    bp = BudgetPass(k, chunk, F.col("_open"), F.col("pi_balance"), order, eligible, f"{prefix}_touched", f"{prefix}_applied")
    grouped = spend(bp.local(grouped), bp) if spend is not None else bp.spend(grouped)
    grouped = grouped.drop("_k") if made_key else grouped
    spent = grouped.groupBy("group_name").agg(
        F.sum(F.when(F.col(f"{prefix}_touched"), F.col(f"{prefix}_applied"))).alias("_spent")
    ).select(F.col("group_name").alias("_sg"), "_spent")
    grouped = grouped.join(spent, F.col("group_name") == F.col("_sg"), "left")
    t, a = F.col(f"{prefix}_touched"), F.col(f"{prefix}_applied")
    grouped = grouped.withColumns(
        {
            "group_used": F.when(t, a).otherwise(F.col("group_used")),
            "balance": F.when(t, (F.col("balance") - a).cast(MONEY)).otherwise(F.col("balance")),
            "pi_balance": F.when(t, (F.col("pi_balance") - a).cast(MONEY)).otherwise(F.col("pi_balance")),
            "group_balance": (F.col("_open") - F.coalesce(F.col("_spent"), _zero())).cast(MONEY),
        }
    ).drop("_og", "_open", "_sg", "_spent")
    rest = (
        lines.filter(F.col("group_name").isNull())
        .withColumn(f"{prefix}_touched", F.lit(False))
        .withColumn(f"{prefix}_applied", F.lit(None).cast(MONEY))
    )
    return grouped.unionByName(rest)


def settlement(lines: DataFrame, debits: DataFrame, month: str) -> DataFrame:
    """What each prepaid group's projects drew in a closed month, beside the group's debit and balance."""
    debit = (
        debits.filter(month_date("month") == month_literal(month))
        .groupBy(F.col("group_name").alias("_dg"))
        .agg(F.max("debit").cast(MONEY).alias("group_debit"))
    )
    drawn = lines.filter(F.col("group_name").isNotNull()).groupBy("group_name", "project").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(payable(lines)).alias("payable_lines"),
        F.sum(F.coalesce(F.col("group_used"), _zero())).cast(MONEY).alias("used"),
        F.max("group_balance").alias("group_balance"),
    )
    return drawn.join(debit, F.col("group_name") == F.col("_dg"), "left").select(
        "group_name", "project", "lines", "payable_lines", "used", "group_debit", "group_balance"
    )


def account_history(contacts: DataFrame, credits: DataFrame, debits: DataFrame, last: str) -> DataFrame:
    """(group_name, month, paid, drawn, balance) for each month up to `last` in which a group paid or drew.

    The balance is everything paid less everything drawn so far; it may be
    negative where an old debit exceeds the payments.
    """
    zero = _zero()
    entries = credits.select("group_name", "month", F.col("credit").alias("paid"), zero.alias("drawn")).unionByName(
        debits.select("group_name", "month", zero.alias("paid"), F.col("debit").alias("drawn"))
    )
    entries = entries.withColumn("month", month_text(month_date("month")))
    monthly = (
        entries.filter(F.col("month") <= normalize_month(last))
        .join(contacts.select("group_name").distinct(), "group_name", "left_semi")
        .groupBy("group_name", "month")
        .agg(F.sum("paid").cast(MONEY).alias("paid"), F.sum("drawn").cast(MONEY).alias("drawn"))
    )
    so_far = Window.partitionBy("group_name").orderBy("month")
    return monthly.withColumn("balance", F.sum(F.col("paid") - F.col("drawn")).over(so_far).cast(MONEY))
