"""Each job with a SQL statement of its result returns exactly that statement's rows."""

import duckdb
import pytest

from billforge.operators.checks import BillingCheckError
from billforge.plans import jobs
from billforge.reference_sql import statements
from tests.conftest import data_dir
from tests.helpers import TABLES, duck_rows, rows_of

JOBS = {
    "flatten_registry": jobs.flatten_registry,
    "read_aliases": jobs.read_aliases,
    "split_pi_policy": jobs.split_pi_policy,
    "active_project_rules": jobs.active_project_rules,
    "institution_domains": jobs.institution_domains,
    "active_partners": jobs.active_partners,
    "rates_as_of": jobs.rates_as_of,
    "read_credit_ledger": jobs.read_credit_ledger,
    "read_month_feeds": jobs.read_month_feeds,
    "union_feeds": jobs.union_feeds,
    "conform_usage": jobs.conform_usage,
    "normalize_clusters": jobs.normalize_clusters,
    "active_memberships": jobs.active_memberships,
    "prepay_opening_balance": jobs.prepay_opening_balance,
    "report_prepay_credits": jobs.report_prepay_credits,
    "check_prepay_overdraft": jobs.check_prepay_overdraft,
    "check_prepay_groups": jobs.check_prepay_groups,
    "check_institution_unique": jobs.check_institution_unique,
    "allocate_budget": jobs.allocate_budget_by_allocation,
    "customer_credit_drawdown": jobs.customer_credit_drawdown,
    "enrich_allocations": jobs.enrich_allocations,
    "derive_project": jobs.derive_project,
    "resolve_aliases": jobs.resolve_aliases,
    "flag_missing_pi": jobs.flag_missing_pi,
    "assign_institution": jobs.assign_institution,
    "match_project_rules": jobs.match_project_rules,
    "flag_billable": jobs.flag_billable,
    "vendor_charges": jobs.vendor_charges,
    "pi_age": jobs.pi_age,
    "audit_unmatched_institution": jobs.audit_unmatched_institution,
    "credit_eligible": jobs.credit_eligible,
    "subsidy_eligible": jobs.subsidy_eligible,
    "billing_warnings": jobs.billing_warnings,
    "timed_project_rules": jobs.timed_project_rules,
    "check_institution_fields": jobs.check_institution_fields,
    "read_prepay_tables": jobs.read_prepay_tables,
    "unregistered_allocations": jobs.unregistered_allocations,
    "check_future_first_month": jobs.check_future_first_month,
    "close_month": jobs.close_billing_month,
    "apply_su_credit": jobs.apply_su_credit,
    "apply_new_pi_credit": jobs.apply_new_pi_credit,
    "apply_subsidy": jobs.apply_subsidy,
    "apply_prepayments": jobs.apply_prepayments,
    "attach_prepay_group": jobs.attach_prepay_group,
    "pi_roster": jobs.pi_roster,
    "budget_used": jobs.budget_used,
    "upsert_credit_ledger": jobs.upsert_credit_ledger,
    "upsert_prepay_debits": jobs.upsert_prepay_debits,
    "report_billable": jobs.report_billable,
    "report_nonbillable": jobs.report_nonbillable,
    "report_consolidated": jobs.report_consolidated,
    "report_vendor": jobs.report_vendor,
    "report_unmanaged_prepay": jobs.report_unmanaged_prepay,
    "report_test_cluster": jobs.report_test_cluster,
    "statement_totals": jobs.statement_totals,
    "month_totals": jobs.month_totals,
    "statement_has_prepay": jobs.statement_has_prepay,
    "project_rollup": jobs.project_rollup,
    "report_sponsor": jobs.report_sponsor,
    "check_balance_identities": jobs.check_balance_identities,
}

SQL = statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    if name in CLOSES_MONTH and not jobs.unregistered_allocations(spark, folder, month="2025-06").isEmpty():
        with pytest.raises(BillingCheckError):
            JOBS[name](spark, folder)
        return
    if name in MUST_FAIL and _count(folder, MUST_FAIL[name].format(sql=SQL[name])) > 0:
        with pytest.raises(BillingCheckError):
            JOBS[name](spark, folder)
        return
    try:
        got = rows_of(JOBS[name](spark, folder))
    except BillingCheckError as e:
        if name not in SPENDS_BUDGETS:
            raise
        _assert_lists_null_cost_lines(spark, folder, e)
        return
    want = duck_rows(folder, SQL[name])
    assert got == want, f"{name}: {len(got)} rows vs {len(want)}; first diff " + str(
        next(((a, b) for a, b in zip(got, want) if a != b), None)
    )


# Jobs that spend budgets pass by pass: they stop, naming the lines, when a
# line a budget reaches has no cost.
SPENDS_BUDGETS = {"apply_su_credit", "apply_new_pi_credit", "apply_subsidy", "apply_prepayments"}


def _assert_lists_null_cost_lines(spark, folder: str, error: BillingCheckError) -> None:
    listed = spark.read.json(error.listings["null_cost"]).select("source_file", "line_no").collect()
    con = duckdb.connect()
    for source_file, line_no in listed:
        row = con.execute(
            f"SELECT count(*), count(cost) FROM read_parquet('{folder}/usage_lines.parquet') "
            "WHERE feed_month = '2025-06' AND source_file = ? AND line_no = ?",
            [source_file, line_no],
        ).fetchone()
        assert row == (1, 0), (source_file, line_no, row)


# Jobs that close the month: they stop when the registry check finds pairs.
CLOSES_MONTH = {
    "close_month", "budget_used", "upsert_credit_ledger", "upsert_prepay_debits", "report_billable",
    "report_nonbillable", "report_consolidated", "report_vendor", "report_unmanaged_prepay", "report_test_cluster",
    "statement_totals", "month_totals", "statement_has_prepay", "project_rollup", "report_sponsor", "check_balance_identities",
}

# Jobs that must stop when their input has these rows: a NULL cost among the
# lines a budget is spent on, a NULL allocation where a project is derived.
MUST_FAIL = {
    "allocate_budget": "SELECT count(*) FROM usage_lines WHERE feed_month = '2025-06' AND cost IS NULL",
    "derive_project": "SELECT count(*) FROM ({sql}) WHERE allocation IS NULL",
    "attach_prepay_group": "SELECT count(*) FROM ({sql}) WHERE project IS NULL",
}


def _count(folder: str, sql: str) -> int:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchone()[0]
