"""Close one billing month: facts, both ledgers and the month's warnings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from billforge import schema as S
from billforge.operators import checks, ledgers
from billforge.plans.pipeline import Directory, MonthPipeline, budget_used, facts_of, spent_by
from billforge.plans.store import Commit, Start, Workspace, new_attempt, new_workspace
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sources.tables import BillingTables


@dataclass
class ClosedMonth:
    month: str
    run_id: str
    lines: DataFrame
    work: DataFrame
    credit_ledger: DataFrame
    prepay_debits: DataFrame
    budget_used: DataFrame
    warnings: dict[str, DataFrame]
    pipeline: MonthPipeline
    attempt: str


def month_pipeline(
    tables: BillingTables,
    month: str,
    policy: BillingPolicy = DEFAULT_POLICY,
    rate_overrides: Mapping[str, object] | None = None,
    known: Directory | None = None,
) -> MonthPipeline:
    """A month's pipeline that keeps its stages in a fresh folder under the shared checkpoint folder."""
    stages = new_workspace(tables.spark, "stages")
    return MonthPipeline(tables, month, policy, rate_overrides, lambda df, name: stages.materialize(df, name), known)


def close_month(
    tables: BillingTables,
    month: str,
    workspace: Workspace,
    run_id: str = "run",
    policy: BillingPolicy = DEFAULT_POLICY,
    rate_overrides: Mapping[str, object] | None = None,
    classified: MonthPipeline | None = None,
) -> ClosedMonth:
    """Close `month`: enrich, classify and discount its lines; advance both ledgers.

    The fatal checks run before anything is written to the workspace; any row
    fails the close, and so does the run id of a committed close. Stages that
    the checks and discounts share are kept in the session's shared checkpoint
    folder. Then the closed lines, the new credit ledger and the new debit
    table are written to folders of this attempt alone. They count once the
    caller commits them (see `commit_close`). `classified` may give the month's
    pipeline, with its lines classified before the ledgers were known.
    """
    store = workspace.ledgers()
    store.require_new(run_id)
    attempt = new_attempt(run_id)

    p = classified or month_pipeline(tables, month, policy, rate_overrides)
    p.tables = tables
    p.run_fatal_checks()

    work = workspace.materialize(p.discounted, "lines", f"month={p.month}", attempt)
    p.release()
    lines = facts_of(work)

    spent_pi = spent_by(work, "_new", "pi")
    new_ledger = ledgers.upsert_credit_ledger(
        tables.credit_ledger, p.pi_budgets, spent_pi, p.month, p.rate(policy.new_pi_credit_rate)
    )
    group_spent = spent_by(work, "_pp", "group_name")
    new_debits = ledgers.upsert_prepay_debits(tables.prepay_debits, group_spent, p.month, policy.clear_unspent_debits)

    new_ledger = store.write_version("credit_ledger", new_ledger, attempt)
    new_debits = store.write_version("prepay_debits", new_debits, attempt)

    warnings = {
        "billing_warnings": checks.billing_warnings(p.classified, p.active_rules),
        "audit_credit_restatement": checks.audit_credit_restatement(p.pi_budgets, new_ledger),
        "audit_unmatched_institution": checks.audit_unmatched_institution(p.classified),
    }
    return ClosedMonth(
        month=p.month,
        run_id=run_id,
        lines=lines,
        work=work,
        credit_ledger=new_ledger,
        prepay_debits=new_debits,
        budget_used=budget_used(work),
        warnings=warnings,
        pipeline=p,
        attempt=attempt,
    )


def opening_tables(tables: BillingTables, workspace: Workspace, month: str) -> tuple[BillingTables, Start]:
    """The tables with the ledgers that a close of `month` begins with, and where these come from."""
    store = workspace.ledgers()
    start = store.start(month)
    ledgers_then = store.opening(start)
    return (tables if ledgers_then is None else tables.with_ledgers(**ledgers_then)), start


def commit_close(closed: ClosedMonth, workspace: Workspace, start: Start) -> Commit:
    """Let the closed month's ledgers count (see `LedgerStore.commit`)."""
    return workspace.ledgers().commit(closed.run_id, closed.month, closed.attempt, start)


def closed_lines(closed: ClosedMonth) -> DataFrame:
    """The closed month's lines with exactly the fact columns."""
    return closed.lines.select(*S.FACT_NAMES)
