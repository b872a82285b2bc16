"""Runnable billing jobs over a folder of billing tables.

Each job takes a Spark session and the folder holding the billing tables (one
Parquet table each) and returns a DataFrame. Jobs that write keep their
outputs in a fresh folder under the session's shared checkpoint folder
(spark.checkpoint.dir). `month` is the billing month, `yyyy-MM`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.months import shift_month
from billforge.operators import checks, classify, discounts, enrich, ledgers, people, prepay, reports
from billforge.operators.allocate import allocate_budget, line_chunk
from billforge.plans.close import ClosedMonth, close_month, closed_lines, commit_close, opening_tables
from billforge.plans.pipeline import MonthPipeline, spent_by
from billforge.plans.run import month_reports
from billforge.plans.store import new_attempt, new_workspace
from billforge.plans.usage_review import LineClassifier, unbilled_usage
from billforge.policy import DEFAULT_POLICY
from billforge.sinks import reports as report_sink
from billforge.sinks import statements as statement_sink
from billforge.sources import aliases as alias_src
from billforge.sources import institutions as inst_src
from billforge.sources import ledgers as ledger_src
from billforge.sources import rates as rate_src
from billforge.sources import registry as reg_src
from billforge.sources import rules as rule_src
from billforge.sources import usage as usage_src
from billforge.sources.exports import load_exports
from billforge.sources.tables import load_tables
from billforge.sources.usage import ORDER

# Billing month a job closes when none is given, and the year-end month the
# fatal checks are run for by default.
DEFAULT_MONTH = "2025-06"
YEAR_END_MONTH = "2025-12"

LINE = ["source_file", "line_no"]

log = logging.getLogger(__name__)


def _pipeline(spark: SparkSession, folder: str, month: str) -> MonthPipeline:
    return MonthPipeline(load_tables(spark, folder), month)


def _close(spark: SparkSession, folder: str, month: str, name: str = "close") -> ClosedMonth:
    ws = new_workspace(spark, name)
    return close_month(load_tables(spark, folder), month, ws, run_id="run-0001")


# Sources -------------------------------------------------------------------

def flatten_registry(spark: SparkSession, folder: str) -> DataFrame:
    return reg_src.flatten_registry(load_tables(spark, folder).registry)


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return alias_src.read_aliases(load_tables(spark, folder).aliases)


def split_pi_policy(spark: SparkSession, folder: str) -> DataFrame:
    return rule_src.split_pi_policy(load_tables(spark, folder).pi_policy)


def active_project_rules(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return rule_src.active_project_rules(load_tables(spark, folder).project_rules, month)


def timed_project_rules(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return rule_src.timed_project_rules(load_tables(spark, folder).project_rules, month)


def institution_domains(spark: SparkSession, folder: str) -> DataFrame:
    return inst_src.institution_domains(load_tables(spark, folder).institutions)


def active_partners(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return inst_src.active_partners(load_tables(spark, folder).institutions, month)


def rates_as_of(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return rate_src.rates_as_of(load_tables(spark, folder).rates, month)


def read_credit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_src.read_credit_ledger(load_tables(spark, folder).credit_ledger)


def read_prepay_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ledger_src.read_prepay_tables(t.prepay_credits, t.prepay_debits, t.prepay_projects, t.prepay_contacts)


def read_month_feeds(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return usage_src.read_month_feeds(load_tables(spark, folder).usage, month)


def union_feeds(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return usage_src.union_feeds(load_tables(spark, folder).usage, month)


def active_memberships(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return prepay.active_memberships(load_tables(spark, folder).prepay_projects, month)


def prepay_opening_balance(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).opening


# Usage stages ----------------------------------------------------------------

def conform_usage(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).conformed.select(*LINE, "feed_month", *S.USAGE_NAMES)


def init_billing_columns(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).initialized.select(*S.FACT_NAMES)


def normalize_clusters(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).normalized.select(*LINE, "raw_cluster", "cluster")


def enrich_allocations(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).registry_enriched.select(
        *LINE, "allocation_id", "cluster", "allocation", "pi", "institution_code", "is_course", "matched"
    )


def resolve_aliases(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).alias_resolved.select(*LINE, "pi_in", "pi")


def assign_institution(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).institution_assigned.select(*LINE, "pi", "institution")


def vendor_charges(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).enriched.select(*LINE, "su_type", "su_hours", "vendor_rate", "vendor_charge")


def derive_project(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Project names of the month's lines; a NULL allocation stops the job."""
    d = _pipeline(spark, folder, month).registry_enriched
    checks.require_empty("allocation present", d.filter(F.col("allocation").isNull()).select(*LINE))
    return enrich.derive_project(d).select(*LINE, "allocation", "project")


def match_project_rules(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _pipeline(spark, folder, month)
    return classify.match_project_rules(p.registry_enriched, p.active_rules).select(
        *LINE, "allocation", "cluster", "passes"
    )


def flag_missing_pi(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return classify.flag_missing_pi(_pipeline(spark, folder, month).alias_resolved).select(*LINE, "pi", "missing_pi")


def flag_billable(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _pipeline(spark, folder, month)
    d = classify.flag_billable(p.institution_assigned, p.active_rules, p.policy_split, p.tables.institutions)
    return d.select(*LINE, "pi", "allocation", "cluster", "institution", "is_course", "is_billable")


def _classified(spark: SparkSession, folder: str, month: str) -> MonthPipeline:
    ws = new_workspace(spark, "classify")
    return MonthPipeline(load_tables(spark, folder), month, materialize=lambda df, n: ws.materialize(df, n))


def credit_eligible(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    c = _classified(spark, folder, month).classified
    return c.select(*LINE, "pi", "su_type", "institution", F.col("credit_eligible").alias("eligible"))


def subsidy_eligible(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    c = _classified(spark, folder, month).classified
    return c.select(*LINE, "pi", "institution", F.col("_sub_elig").alias("eligible"))


def enrich_usage(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's enriched lines, stored once; fails on unregistered allocations."""
    ws = new_workspace(spark, "enrich")
    p = MonthPipeline(load_tables(spark, folder), month)
    passes = classify.match_project_rules(p.registry_enriched, p.active_rules)
    checks.require_empty("unregistered_allocations", checks.unregistered_allocations(passes, p.registry_flat))
    return ws.materialize(p.enriched.select(*LINE, *S.USAGE_NAMES, "is_course", "vendor_rate", "vendor_charge"), "enriched")


def classify_usage(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _classified(spark, folder, month)
    checks.require_empty("unregistered_allocations", checks.unregistered_allocations(p.classified, p.registry_flat))
    return p.classified.select(
        *LINE, *S.USAGE_NAMES, "is_course", "vendor_rate", "vendor_charge", "is_billable", "missing_pi"
    )


def pi_age(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _pipeline(spark, folder, month).pi_age


def pi_roster(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return discounts.pi_roster(_classified(spark, folder, month).classified, "credit_eligible")


def attach_prepay_group(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Prepaid groups of the month's lines by project; a NULL allocation stops the job."""
    p = _pipeline(spark, folder, month)
    checks.require_empty("null_allocation", p.registry_enriched.filter(F.col("allocation").isNull()).select(*LINE))
    d = prepay.attach_prepay_group(enrich.derive_project(p.institution_assigned), p.project_groups)
    return d.select(*LINE, "project", "group_name", "group_institution", "group_managed", "invoice_email")


def allocate_budget_by_allocation(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, budget: str = "500.00"
) -> DataFrame:
    """Spend one budget per allocation id over its lines in input order (b = cost).

    A NULL cost stops the job.
    """
    lines = usage_src.month_lines(load_tables(spark, folder).usage, month)
    checks.require_empty("cost present", lines.filter(F.col("cost").isNull()).select(*LINE))
    lines = lines.withColumn("_chunk", line_chunk("_rank", "source_file", "line_no", DEFAULT_POLICY.chunk_lines))
    out = allocate_budget(
        lines, key="allocation_id", budget=F.lit(budget), balance=F.col("cost"), order=ORDER, chunk="_chunk"
    )
    return out.select(*LINE, "allocation_id", "touched", "applied")


# Discount stages ---------------------------------------------------------------

def _discount_stage(spark: SparkSession, folder: str, month: str, pi_passes: int, prepay_pass: bool = False):
    """The month's pipeline after everything that stops one of its first passes was checked.

    That is a NULL cost on a line that a budget reaches; from the new-PI credit
    on, a PI whose ledger begins after the month; and from the subsidy on,
    which needs project names, a NULL allocation.
    """
    p = _classified(spark, folder, month)
    stops = {"null_cost": p.null_cost_lines(pi_passes, prepay_pass)}
    if pi_passes > 1:
        stops["check_future_first_month"] = checks.check_future_first_month(p.pi_age)
    if pi_passes > 2:
        stops["null_allocation"] = p.classified.filter(F.col("allocation").isNull()).select(*LINE)
    checks.require_all_empty(stops)
    return p


def _spent(p: MonthPipeline, work: DataFrame, name: str) -> DataFrame:
    """Store a discount pass's lines, so that the lines kept for the passes can be freed."""
    work = new_workspace(work.sparkSession, name).materialize(work, "lines")
    p.release()
    return work


def apply_su_credit(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _discount_stage(spark, folder, month, 1)
    return _spent(p, p.after_su_credit, "su-credit").select(
        *LINE, "pi", "su_type", "credit", "credit_code", "balance", "pi_balance"
    )


def apply_new_pi_credit(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Spend the new-PI credit and write the credit ledger that results."""
    p = _discount_stage(spark, folder, month, 2)
    work = _spent(p, p.after_new_pi_credit, "new-pi-credit")
    ledger = ledgers.upsert_credit_ledger(
        p.tables.credit_ledger, p.pi_budgets, spent_by(work, "_new", "pi"), p.month, p.rate(p.policy.new_pi_credit_rate)
    )
    new_workspace(spark, "credit-ledger").ledgers().write_version("credit_ledger", ledger, f"month-{p.month}")
    return work.select(*LINE, "pi", "credit", "credit_code", "balance", "pi_balance")


def apply_subsidy(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _discount_stage(spark, folder, month, 3)
    return _spent(p, p.after_subsidy, "subsidy").select(*LINE, "pi", "project", "subsidy", "balance", "pi_balance")


def apply_prepayments(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Draw the prepaid groups' balances and write the debit table that results."""
    p = _discount_stage(spark, folder, month, 3, prepay_pass=True)
    work = _spent(p, p.discounted, "prepayments")
    debits = ledgers.upsert_prepay_debits(p.tables.prepay_debits, spent_by(work, "_pp", "group_name"), p.month)
    new_workspace(spark, "prepay-debits").ledgers().write_version("prepay_debits", debits, f"month-{p.month}")
    return work.select(*LINE, "group_name", "group_used", "group_balance", "balance", "pi_balance")


# Closed month -------------------------------------------------------------------

def close_billing_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return closed_lines(_close(spark, folder, month))


def upsert_credit_ledger(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, folder, month).credit_ledger


def upsert_prepay_debits(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, folder, month).prepay_debits


def budget_used(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, folder, month).budget_used


def audit_credit_restatement(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, folder, month).warnings["audit_credit_restatement"]


def check_balance_identities(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return checks.check_balance_identities(_close(spark, folder, month).lines)


def statement_has_prepay(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return reports.statement_has_prepay(_close(spark, folder, month).lines)


def statement_totals(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return reports.statement_totals(_close(spark, folder, month).lines)


def month_totals(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per institution: payable lines, PIs, cost, credits, group draw, subsidy and amount payable."""
    return reports.month_totals(_close(spark, folder, month).lines)


def project_rollup(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    r = reports.project_rollup(_close(spark, folder, month).lines)
    return r.select("project", "lines", "cost", "credit", "subsidy", "pi_balance", "first_file", "first_line")


def _written_report(spark: SparkSession, folder: str, month: str, name: str) -> DataFrame:
    """Close the month, write one of its reports as CSV and return the report's rows."""
    closed = _close(spark, folder, month, name)
    report = month_reports(closed)[name]
    target = new_workspace(spark, "reports").path(closed.month)
    report_sink.write_report(
        report, target, report_sink.REPORT_FILES[name], closed.month, reports.HEADER_OVERRIDES.get(name)
    )
    return report.drop(*ORDER)


def report_billable(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_billable")


def report_nonbillable(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_nonbillable")


def report_consolidated(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_consolidated")


def report_sponsor(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_sponsor")


def report_vendor(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_vendor")


def report_unmanaged_prepay(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_unmanaged_prepay")


def report_prepay_credits(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.report_prepay_credits(t.prepay_credits, t.prepay_contacts, month)


def report_test_cluster(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _written_report(spark, folder, month, "report_test_cluster")


def report_pi_statements(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return reports.report_pi_statements(_close(spark, folder, month).lines)


def project_report_billable(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The billable report with display headers, columns in report order."""
    lines = _close(spark, folder, month).lines
    return reports.project_report(lines.filter(classify.payable(lines)), reports.BILLABLE_COLUMNS)


def render_statements(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Write a document file for each payable PI, and return the documents."""
    lines = _close(spark, folder, month).lines
    pieces = statement_sink.statement_pieces(reports.report_pi_statements(lines), lines, month)
    statement_sink.write_statements(pieces, new_workspace(spark, "statements").path(month))
    return statement_sink.whole_statements(pieces)


def write_billable_report(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Write the billable report CSV and return its lines as (line, text)."""
    ws = new_workspace(spark, "write-report")
    c = close_month(load_tables(spark, folder), month, ws, run_id="run-0001")
    path = report_sink.write_report(reports.report_billable(c.lines, order=True), ws.path("reports"), "billable", c.month)
    return report_sink.read_lines(spark, path)


# Checks ---------------------------------------------------------------------------

def check_institution_fields(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_institution_fields(load_tables(spark, folder).institutions)


def check_institution_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_institution_unique(load_tables(spark, folder).institutions)


def validate_institution_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every error in the institution list; any error stops the job, which lists them."""
    problems = checks.validate_institution_list(load_tables(spark, folder).institutions)
    checks.require_empty("institution list", problems)
    return problems


def check_future_first_month(spark: SparkSession, folder: str, month: str = YEAR_END_MONTH) -> DataFrame:
    return checks.check_future_first_month(_pipeline(spark, folder, month).pi_age)


def check_prepay_overdraft(spark: SparkSession, folder: str, month: str = YEAR_END_MONTH) -> DataFrame:
    t = load_tables(spark, folder)
    return checks.check_prepay_overdraft(t.prepay_contacts, t.prepay_credits, t.prepay_debits, month)


def check_prepay_groups(spark: SparkSession, folder: str, month: str = YEAR_END_MONTH) -> DataFrame:
    t = load_tables(spark, folder)
    return checks.check_prepay_groups(t.prepay_contacts, t.prepay_credits, t.prepay_debits, t.prepay_projects, month)


def unregistered_allocations(spark: SparkSession, folder: str, month: str = YEAR_END_MONTH) -> DataFrame:
    p = _pipeline(spark, folder, month)
    passes = classify.match_project_rules(p.registry_enriched, p.active_rules)
    return checks.unregistered_allocations(passes, p.registry_flat)


def audit_unmatched_institution(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return checks.audit_unmatched_institution(_pipeline(spark, folder, month).institution_assigned)


def billing_warnings(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    p = _classified(spark, folder, month)
    return checks.billing_warnings(p.classified, p.active_rules)


def closing_checks(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Try to close the month; (check, violations) for everything that can stop it.

    The month is closed only if every count is 0. Otherwise no line or ledger
    is written; every violating row is listed in files, sorted, and the log
    names their folders.
    """
    p = _classified(spark, folder, month)
    named = p.fatal_checks()
    found = checks.violation_counts(named)
    if found:
        for name, listing in checks.list_violations({n: named[n] for n in found}).items():
            log.warning("%s: %d rows, listed in %s", name, found[name], listing)
    else:
        _close(spark, folder, month)
    return spark.createDataFrame([(name, found.get(name, 0)) for name in named], "check string, violations bigint")


# Whole runs ------------------------------------------------------------------------

def run_billing_month(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: str = "run-0001"
) -> DataFrame:
    """The scheduled run: close, write every report and statement, publish the ledgers."""
    from billforge.plans.run import run_billing_month as run

    ws = new_workspace(spark, "monthly-run")
    return run(load_tables(spark, folder), month, ws.root, run_id)


def bill_from_files(
    spark: SparkSession, folder: str, tables: str, month: str = DEFAULT_MONTH, rates: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a month from the exported input files in `folder` alone; the closed lines.

    Policy, rules, institutions and rates are tables in the folder `tables`.
    Writes every report and statement, and both new ledgers as CSV files.
    """
    from billforge.plans.run import run_billing_month as run, run_lines, run_warnings

    ws = new_workspace(spark, "from-files")
    run(load_exports(spark, folder, tables, month), month, ws.root, "run-0001", rate_overrides=rates, ledger_files=True)
    for name, found in run_warnings(ws, "run-0001").items():
        log.warning("%s: %d rows", name, found.count())
    return run_lines(ws, "run-0001")


def export_reports(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """(artifact, path, rows) of every report and the statements of one closed month."""
    from billforge.plans.run import export_reports as export

    ws = new_workspace(spark, "export")
    c = close_month(load_tables(spark, folder), month, ws, run_id="run-0001")
    rows = export(c, ws.root, "run-0001")
    return spark.createDataFrame(rows, "artifact string, path string, rows bigint")


def rerun_closed_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Close the month twice, the second time from the first run's own ledgers.

    Fails unless the second run's lines, credit ledger and debit table equal
    the first's; returns the credit ledger after the second run.
    """
    from billforge.plans.run import same_rows

    ws = new_workspace(spark, "rerun")
    tables = load_tables(spark, folder)
    first = close_month(tables, month, ws, run_id="first")
    second = close_month(tables.with_ledgers(first.credit_ledger, first.prepay_debits), month, ws, run_id="second")
    for what, a, b in (
        ("billing lines", closed_lines(first), closed_lines(second)),
        ("credit ledger", first.credit_ledger, second.credit_ledger),
        ("debit table", first.prepay_debits, second.prepay_debits),
    ):
        if not same_rows(a, b):
            raise checks.BillingCheckError(f"re-running {month} changed the {what}")
    return second.credit_ledger


def close_month_sequence(
    spark: SparkSession, folder: str, first: str = DEFAULT_MONTH, last: str = "2025-11"
) -> DataFrame:
    """Close each month from `first` to `last` in order; the credit ledger after the last."""
    from billforge.plans.run import close_months, month_range

    ws = new_workspace(spark, "sequence")
    return close_months(load_tables(spark, folder), month_range(first, last), ws).credit_ledger


def prepay_account_history(
    spark: SparkSession, folder: str, first: str = DEFAULT_MONTH, last: str = "2025-11"
) -> DataFrame:
    """Close `first`..`last`; each prepaid group's payments, draws and balance by month."""
    from billforge.plans.run import close_months, month_range

    tables = load_tables(spark, folder)
    closed = close_months(tables, month_range(first, last), new_workspace(spark, "accounts"))
    return prepay.account_history(tables.prepay_contacts, tables.prepay_credits, closed.prepay_debits, last)


def reconcile_ledgers(
    spark: SparkSession, folder: str, first: str = DEFAULT_MONTH, last: str = "2025-11"
) -> DataFrame:
    """Close `first`..`last`; per PI or group and month, what the final ledgers record against what lines received."""
    from billforge.plans.run import close_each_month, month_range

    closed = close_each_month(load_tables(spark, folder), month_range(first, last), new_workspace(spark, "reconcile"))
    used = reduce(DataFrame.unionByName, (c.budget_used.withColumn("month", F.lit(c.month)) for c in closed))
    return ledgers.reconcile_ledgers(used, closed[-1].credit_ledger, closed[-1].prepay_debits)


def explain_unbilled_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage of all months that nobody pays for: lines and cost by month, project and reasons."""
    tables = load_tables(spark, folder)
    return unbilled_usage(LineClassifier(tables)(tables.usage))


def audit_repeat_credits(
    spark: SparkSession, folder: str, first: str = DEFAULT_MONTH, last: str = "2025-11"
) -> DataFrame:
    """Close `first`..`last`; the credit ledger's entries of people who spent the new-PI credit under several names."""
    return people.repeat_credits(close_month_sequence(spark, folder, first, last), load_tables(spark, folder).aliases)


def settle_prepaid_groups(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Close the month with the strict rules for prepaid groups; what each group's projects drew.

    Only payable lines draw, a group that spends nothing loses its old debit
    for the month, and the sponsor report, which is written, sums draws per project.
    """
    policy = replace(DEFAULT_POLICY, prepay_payable_only=True, clear_unspent_debits=True, sum_project_draws=True)
    ws = new_workspace(spark, "settlement")
    c = close_month(load_tables(spark, folder), month, ws, run_id="run-0001", policy=policy)
    report_sink.write_report(reports.report_sponsor(c.lines, policy, order=True), ws.path("reports"), "sponsor", c.month)
    return prepay.settlement(c.lines, c.prepay_debits, c.month)


def replay_from_month(
    spark: SparkSession, folder: str, first: str = DEFAULT_MONTH, corrected: str = "2025-07", last: str = "2025-08",
    usage: DataFrame | None = None,
) -> DataFrame:
    """Close `first`..`last`, then close again from `corrected` on with the corrected `usage`.

    Returns the credit ledger after the replay. Without a correction the
    replayed ledgers must equal the originals, or the job fails.
    """
    from billforge.plans.run import close_months, month_range, replay_from_month as replay, same_rows

    ws = new_workspace(spark, "replay")
    tables = load_tables(spark, folder)
    original = close_months(tables, month_range(first, last), ws)
    replayed = replay(tables if usage is None else tables.with_usage(usage), corrected, last, ws)
    if usage is None and not (
        same_rows(original.credit_ledger, replayed.credit_ledger) and same_rows(original.prepay_debits, replayed.prepay_debits)
    ):
        raise checks.BillingCheckError("replaying unchanged months changed a ledger")
    return replayed.credit_ledger


def write_ledger(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Store the ledger read as version 'previous' and the new one as 'current'.

    Both are read back from the store after the write. The new versions are
    committed only after they are written, so a failed run leaves 'previous'
    current.
    """
    ws = new_workspace(spark, "ledger")
    store = ws.ledgers()
    tables = load_tables(spark, folder)
    kept = new_attempt("previous")
    previous = store.write_version("credit_ledger", tables.credit_ledger, kept)
    store.write_version("prepay_debits", tables.prepay_debits, kept)
    last_month = shift_month(month, -1)
    store.commit("previous", last_month, kept, store.start(last_month))
    opened, start = opening_tables(tables, ws, month)
    closed = close_month(opened, month, ws, run_id="current")
    commit_close(closed, ws, start)
    cols = ["pi", "first_invoice_month", "initial_credits", "used_1", "used_2"]
    current = store.read_version("credit_ledger", store.committed("current").attempt)
    return previous.select(F.lit("previous").alias("version"), *cols).unionByName(
        current.select(F.lit("current").alias("version"), *cols)
    )


def publish_billable_report(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: str = "run-0001"
) -> DataFrame:
    """Publish the billable report: (kind, path relative to the run folder, lines)."""
    ws = new_workspace(spark, "publish")
    c = close_month(load_tables(spark, folder), month, ws, run_id=run_id)
    copies, _ = report_sink.publish_report(reports.report_billable(c.lines, order=True), ws.root, "billable", c.month, run_id)
    rows = []
    for kind, path in copies:
        rel = path.split(ws.root.rstrip("/") + "/", 1)[-1]
        rows.append((kind, rel, spark.read.text(path).count()))
    return spark.createDataFrame(rows, "kind string, path string, lines bigint")


def customer_credit_drawdown(
    spark: SparkSession, folder: str, year: int = 1998, budget: str = "150000.00", chunk_orders: int = 1_000_000
) -> DataFrame:
    """Spend a credit per customer across the customer's order lines of one ship year.

    Lines are ordered by (order, line number, part, supplier, price); a line's
    cost is its extended price rounded half up to cents. One row per customer:
    lines, cost, credit spent and balance owed.
    """
    li = spark.read.parquet(f"{folder.rstrip('/')}/lineitem.parquet")
    orders = spark.read.parquet(f"{folder.rstrip('/')}/orders.parquet").select("o_orderkey", "o_custkey")
    ts = li.schema["l_shipdate"].dataType
    lines = li.filter(
        (F.col("l_shipdate") >= F.lit(f"{year}-01-01 00:00:00").cast(ts))
        & (F.col("l_shipdate") < F.lit(f"{year + 1}-01-01 00:00:00").cast(ts))
        & F.col("l_extendedprice").isNotNull()
    ).select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice")
    d = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "inner").filter(F.col("o_custkey").isNotNull())
    d = d.withColumn("cost", F.col("l_extendedprice").cast(S.MONEY))
    d = d.withColumn("_chunk", F.floor(F.col("l_orderkey") / F.lit(chunk_orders)))
    order = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"]
    spent = allocate_budget(d, key="o_custkey", budget=F.lit(budget), balance=F.col("cost"), order=order, chunk="_chunk")
    zero = F.lit(0).cast(S.MONEY)
    per = spent.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("cost"), zero)).cast(S.MONEY).alias("cost"),
        F.sum(F.coalesce(F.col("applied"), zero)).cast(S.MONEY).alias("credit"),
    )
    return per.withColumn("balance", (F.col("cost") - F.col("credit")).cast(S.MONEY))
