"""Monthly reports over a closed month's billing lines.

Each report is a filter and projection of the one closed fact table, so they
share a single materialised input. Report functions return the report's
columns; `order=True` also keeps the input-order columns for sinks that must
write lines in input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.text import dollar_text
from billforge.operators.allocate import ordered_position
from billforge.operators.classify import payable
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sources.usage import ORDER, with_order



def _zero():
    return F.lit(0).cast(S.MONEY)

USAGE_13 = S.USAGE_NAMES
BILLABLE_COLUMNS = S.USAGE_NAMES[:12] + [
    "group_name", "group_institution", "group_balance", "cost", "group_used", "credit", "credit_code", "balance",
]
PREPAY_COLUMNS = [c for c in BILLABLE_COLUMNS if c != "cluster"]
SPONSOR_COLUMNS = [
    "invoice_month", "pi", "cluster", "project", "group_name", "group_institution", "group_balance",
    "cost", "group_used", "credit", "subsidy", "balance",
]
VENDOR_COLUMNS = ["invoice_month", "allocation", "cluster", "institution", "su_hours", "su_type", "vendor_rate", "vendor_charge"]
PREPAY_CREDIT_COLUMNS = ["month", "group_name", "credit"]

# Display headers per report where they differ from the fact table's.
HEADER_OVERRIDES = {
    "report_vendor": {"su_hours": "SU Hours"},
    "report_prepay_credits": {"month": "Month", "group_name": "Group Name", "credit": "Credit"},
}

# Group columns hidden from a statement whose PI has no prepaid group.
STATEMENT_GROUP_COLUMNS = ["group_name", "group_institution", "group_balance", "group_used"]
STATEMENT_MONEY = ["rate", "group_balance", "cost", "group_used", "credit", "balance"]


def project_report(df: DataFrame, columns: Sequence[str], headers: dict[str, str] | None = None) -> DataFrame:
    """Select `columns` in order and rename them to their display headers."""
    h = {**S.HEADERS, **(headers or {})}
    return df.select(*[F.col(c).alias(h.get(c, c)) for c in columns])


def _select(df: DataFrame, columns: Sequence[str], order: bool) -> DataFrame:
    if order:
        df = with_order(df) if "_rank" not in df.columns else df
        return df.select(*columns, *ORDER)
    return df.select(*columns)


def report_billable(facts: DataFrame, order: bool = False) -> DataFrame:
    """Payable lines (billable with a PI) with discounts and balances."""
    return _select(facts.filter(payable(facts)), BILLABLE_COLUMNS, order)


def report_nonbillable(facts: DataFrame, order: bool = False) -> DataFrame:
    """Lines that are not billable, whatever their PI, with the 13 usage columns."""
    return _select(facts.filter(~F.col("is_billable")), USAGE_13, order)


def report_consolidated(facts: DataFrame, institutions: DataFrame, order: bool = False) -> DataFrame:
    """Payable lines of institutions flagged for consolidation or of managed prepay groups."""
    flagged = (
        institutions.filter(F.coalesce(F.col("include_in_consolidated"), F.lit(False)))
        .select(F.col("display_name").alias("_ci"))
        .distinct()
    )
    d = facts.filter(payable(facts)).join(flagged, F.col("institution") == F.col("_ci"), "left")
    d = d.filter(F.col("_ci").isNotNull() | F.coalesce(F.col("group_managed"), F.lit(False)))
    return _select(d, BILLABLE_COLUMNS, order)


def project_rollup(facts: DataFrame, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The sponsor's payable lines summed per project, with the project's first line.

    Sums read NULL as 0. The first line in input order supplies the columns of
    the sponsor report that are not summed.
    """
    d = with_order(facts.filter(payable(facts) & (F.col("institution") == F.lit(policy.sponsor_institution))))
    first = F.struct(*[F.col(c) for c in ORDER])
    keep = F.struct(
        "source_file", "line_no", "invoice_month", "pi", "cluster", "group_name", "group_institution",
        "group_balance", "group_used",
    )
    g = d.groupBy("project").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("cost"), _zero())).cast(S.MONEY).alias("cost"),
        F.sum(F.coalesce(F.col("credit"), _zero())).cast(S.MONEY).alias("credit"),
        F.sum(F.coalesce(F.col("subsidy"), _zero())).cast(S.MONEY).alias("subsidy"),
        F.sum(F.coalesce(F.col("pi_balance"), _zero())).cast(S.MONEY).alias("pi_balance"),
        F.min_by(keep, first).alias("first"),
        F.sum("group_used").cast(S.MONEY).alias("drawn"),
    )
    drawn = F.col("drawn" if policy.sum_project_draws else "first.group_used")
    return g.select(
        "project", "lines", "cost", "credit", "subsidy", "pi_balance",
        F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line"),
        F.col("first.invoice_month").alias("invoice_month"), F.col("first.pi").alias("pi"),
        F.col("first.cluster").alias("cluster"), F.col("first.group_name").alias("group_name"),
        F.col("first.group_institution").alias("group_institution"),
        F.col("first.group_balance").alias("group_balance"), drawn.alias("group_used"),
    )


def report_sponsor(facts: DataFrame, policy: BillingPolicy = DEFAULT_POLICY, order: bool = False) -> DataFrame:
    """One row per sponsor project: summed amounts; balance is what its PIs pay."""
    r = project_rollup(facts, policy).withColumn("balance", F.col("pi_balance"))
    if order:
        r = r.withColumn("source_file", F.col("first_file")).withColumn("line_no", F.col("first_line"))
        return with_order(r).select(*SPONSOR_COLUMNS, *ORDER)
    return r.select(*SPONSOR_COLUMNS)


def report_vendor(facts: DataFrame, policy: BillingPolicy = DEFAULT_POLICY, order: bool = False) -> DataFrame:
    """Lines of the listed GPU SU types, billable or not, with the vendor charge."""
    return _select(facts.filter(F.col("su_type").isin(*policy.vendor_report_su_types)), VENDOR_COLUMNS, order)


def report_unmanaged_prepay(facts: DataFrame, order: bool = False) -> DataFrame:
    """Lines of prepay groups explicitly not managed by the operator (NULL excluded)."""
    return _select(facts.filter(F.col("group_managed") == F.lit(False)), PREPAY_COLUMNS, order)


def report_prepay_credits(credits: DataFrame, contacts: DataFrame, month: str) -> DataFrame:
    """Payments dated in the month for managed groups; repeated payments stay."""
    from billforge.functions.months import month_date, month_literal
    from billforge.functions.text import yes_flag

    managed = contacts.filter(yes_flag(F.col("managed"))).select(F.col("group_name").alias("_mg")).distinct()
    d = credits.filter(month_date(F.col("month")) == month_literal(month))
    return d.join(managed, F.col("group_name") == F.col("_mg"), "left_semi").select(*PREPAY_CREDIT_COLUMNS)


def report_test_cluster(facts: DataFrame, policy: BillingPolicy = DEFAULT_POLICY, order: bool = False) -> DataFrame:
    """Lines of the test cluster, billable or not, with the 13 usage columns."""
    return _select(facts.filter(F.col("cluster") == F.lit(policy.test_cluster)), USAGE_13, order)


def statement_has_prepay(facts: DataFrame) -> DataFrame:
    """Per payable PI: whether any payable line has a prepaid group."""
    return (
        facts.filter(payable(facts))
        .groupBy("pi")
        .agg(F.bool_or(F.col("group_name").isNotNull()).alias("has_prepay"))
    )


def statement_totals(facts: DataFrame) -> DataFrame:
    """Per payable PI: line count and summed cost, credit and balance (NULL as 0)."""
    return (
        facts.filter(payable(facts))
        .groupBy("pi")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("cost"), _zero())).cast(S.MONEY).alias("cost"),
            F.sum(F.coalesce(F.col("credit"), _zero())).cast(S.MONEY).alias("credit"),
            F.sum(F.coalesce(F.col("balance"), _zero())).cast(S.MONEY).alias("balance"),
        )
    )


def month_totals(facts: DataFrame) -> DataFrame:
    """Per institution, the payable lines of a closed month summed (NULL as 0).

    What the billing team reads before statements go out: lines, PIs, cost,
    credits, prepaid group draw, subsidy and the amount the PIs pay
    (the summed pi_balance). Lines with no institution form their own row.
    Partial sums are taken before the shuffle, so an institution holding
    most lines still sends one row per task.
    """
    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), _zero())).cast(S.MONEY)

    return (
        facts.filter(payable(facts))
        .groupBy("institution")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("pi").alias("pis"),
            total("cost").alias("cost"),
            total("credit").alias("credit"),
            total("group_used").alias("group_used"),
            total("subsidy").alias("subsidy"),
            total("pi_balance").alias("amount_payable"),
        )
    )


def _cell(c: str) -> Column:
    if c in STATEMENT_MONEY:
        return dollar_text(F.col(c))
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def report_pi_statements(facts: DataFrame, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Statement rows of every payable PI as display text, with a totals row.

    Lines are numbered 1..n per PI in input order (chunk by chunk, so a PI
    with a huge share of lines is still numbered in parallel); line n+1 is the
    totals row. Money gets a '$' prefix, NULL shows as ''. A PI without a
    prepaid group shows its group columns blank.
    """
    d = with_order(facts.filter(payable(facts)))
    d = d.withColumn(
        "_chunk",
        F.struct(F.col("_rank"), F.col("source_file"), F.floor(F.col("line_no") / F.lit(policy.chunk_lines))),
    )
    d = ordered_position(d, "pi", ORDER, chunk="_chunk", position_col="_line")
    prepay = statement_has_prepay(facts).select(F.col("pi").alias("_hp_pi"), "has_prepay")
    d = d.join(prepay, F.col("pi") == F.col("_hp_pi"), "left")
    rows = d.select(
        F.col("pi").alias("pi_key"),
        F.col("_line").cast("int").alias("line"),
        F.col("has_prepay"),
        *[
            (F.when(F.col("has_prepay"), _cell(c)).otherwise(F.lit("")) if c in STATEMENT_GROUP_COLUMNS else _cell(c)).alias(c)
            for c in PREPAY_COLUMNS
        ],
    )
    totals = statement_totals(facts).join(prepay, F.col("pi") == F.col("_hp_pi"), "left")
    blank = F.lit("")
    total_cells = {c: blank for c in PREPAY_COLUMNS}
    total_cells["invoice_month"] = F.lit("Total")
    total_cells["cost"] = dollar_text(F.col("cost"))
    total_cells["credit"] = dollar_text(F.col("credit"))
    total_cells["balance"] = dollar_text(F.col("balance"))
    total_rows = totals.select(
        F.col("pi").alias("pi_key"),
        (F.col("lines") + 1).cast("int").alias("line"),
        F.col("has_prepay"),
        *[total_cells[c].alias(c) for c in PREPAY_COLUMNS],
    )
    return rows.unionByName(total_rows)
