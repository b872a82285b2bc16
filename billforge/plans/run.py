"""The scheduled monthly run and the multi-month plans built on close_month.

A run closes the month, writes every report (a current and an archive copy)
and every statement, records what it wrote, and only then commits both new
ledger versions. A run stopped before the commit leaves the previous ledgers
current; starting it again under the same run id begins with those same
ledgers and writes to folders of its own, so a budget is never spent twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from billforge import schema as S
from billforge.functions.months import normalize_month, shift_month
from billforge.operators import reports
from billforge.plans.close import ClosedMonth, close_month, commit_close, month_pipeline, opening_tables
from billforge.plans.pipeline import MonthPipeline, directory
from billforge.plans.store import Workspace, new_workspace
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sinks import reports as report_sink
from billforge.sinks import statements as statement_sink
from billforge.sinks.reports import REPORT_FILES
from billforge.sources.exports import write_headed_csv
from billforge.sources.rules import timed_project_rules
from billforge.sources.tables import BillingTables

ARTIFACTS_SCHEMA = T.StructType([T.StructField("artifact", T.StringType()), T.StructField("rows", T.LongType())])

# Reports that pick lines of the month and leave them where they are.
LINE_REPORTS = ("report_billable", "report_nonbillable", "report_vendor", "report_unmanaged_prepay", "report_test_cluster")


def month_reports(closed: ClosedMonth, policy: BillingPolicy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """The monthly reports of a closed month, each with its input-order columns."""
    lines = closed.lines
    t = closed.pipeline.tables
    return {
        "report_billable": reports.report_billable(lines, order=True),
        "report_nonbillable": reports.report_nonbillable(lines, order=True),
        "report_consolidated": reports.report_consolidated(lines, t.institutions, order=True),
        "report_sponsor": reports.report_sponsor(lines, policy, order=True),
        "report_vendor": reports.report_vendor(lines, policy, order=True),
        "report_unmanaged_prepay": reports.report_unmanaged_prepay(lines, order=True),
        "report_prepay_credits": reports.report_prepay_credits(t.prepay_credits, t.prepay_contacts, closed.month),
        "report_test_cluster": reports.report_test_cluster(lines, policy, order=True),
    }


def export_reports(
    closed: ClosedMonth, root: str, run_id: str, policy: BillingPolicy = DEFAULT_POLICY
) -> list[tuple[str, str, int]]:
    """Publish every report and write every statement: (artifact, path, rows).

    The lines are brought into input order once, for all reports, and kept
    (memory and disk) until these are written.
    """
    out = []
    lines = report_sink.in_ranges(closed.lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for artifact, df in month_reports(replace(closed, lines=lines), policy).items():
            copies, rows = report_sink.publish_report(
                df, root, REPORT_FILES[artifact], closed.month, run_id, reports.HEADER_OVERRIDES.get(artifact),
                dealt=artifact in LINE_REPORTS,
            )
            out.append((artifact, copies[0][1], rows))
    finally:
        lines.unpersist()
    rows = reports.report_pi_statements(closed.lines, policy)
    pieces = statement_sink.statement_pieces(rows, closed.lines, closed.month, policy)
    folder = f"{root.rstrip('/')}/statements/{closed.month}/run_id={run_id}"
    n_docs = statement_sink.write_statements(pieces, folder, policy)
    out.append(("render_statements", folder, n_docs))
    return out


def run_billing_month(
    tables: BillingTables,
    month: str,
    root: str,
    run_id: str,
    policy: BillingPolicy = DEFAULT_POLICY,
    rate_overrides: Mapping[str, object] | None = None,
    ledger_files: bool = False,
) -> DataFrame:
    """Close the month, write all reports and statements, then publish the ledgers.

    The month's warnings and the project rules with a time range that are in
    force are written beside the record (see `run_warnings`), and with
    `ledger_files` both new ledgers as CSV too.
    Returns one row per output written with its row count. A run id that
    already committed returns what it recorded without running again.
    """
    spark = tables.spark
    ws = Workspace(spark, root)
    before = ws.ledgers().committed(run_id)
    if before is not None:
        if before.month != normalize_month(month):
            raise ValueError(f"run {run_id} closed {before.month}; {month} needs a run id of its own")
        return spark.read.parquet(ws.path("runs", before.attempt, "artifacts"))
    opened, start = opening_tables(tables, ws, month)
    closed = close_month(opened, month, ws, run_id, policy, rate_overrides)
    written = export_reports(closed, root, run_id, policy)
    timed = timed_project_rules(opened.project_rules, closed.month)
    for name, found in {**closed.warnings, "timed_project_rules": timed}.items():
        ws.materialize(found, "runs", closed.attempt, "warnings", name)
    if ledger_files:
        for name, ledger in (("credit_ledger", closed.credit_ledger), ("prepay_debits", closed.prepay_debits)):
            write_headed_csv(ledger, ws.path("runs", closed.attempt, f"{name}.csv"))
    rows = [(a, n) for a, _, n in written]
    rows.append(("upsert_credit_ledger", closed.credit_ledger.count()))
    rows.append(("upsert_prepay_debits", closed.prepay_debits.count()))
    record = ws.materialize(spark.createDataFrame(rows, ARTIFACTS_SCHEMA).coalesce(1), "runs", closed.attempt, "artifacts")
    commit_close(closed, ws, start)
    return record


def run_warnings(ws: Workspace, run_id: str) -> dict[str, DataFrame]:
    """The warnings that a committed run wrote, and the timed rules it applied, by name."""
    names = ("billing_warnings", "audit_credit_restatement", "audit_unmatched_institution", "timed_project_rules")
    attempt = ws.ledgers().committed(run_id).attempt
    return {n: ws.spark.read.parquet(ws.path("runs", attempt, "warnings", n)) for n in names}


def run_lines(ws: Workspace, run_id: str) -> DataFrame:
    """The billing lines that a committed run closed."""
    commit = ws.ledgers().committed(run_id)
    return ws.spark.read.parquet(ws.path("lines", f"month={commit.month}", commit.attempt)).select(*S.FACT_NAMES)


def close_each_month(
    tables: BillingTables,
    months: Sequence[str],
    ws: Workspace,
    run_prefix: str = "seq",
    policy: BillingPolicy = DEFAULT_POLICY,
    rate_overrides=None,
) -> list[ClosedMonth]:
    """Close months in order, each reading the ledgers the month before wrote and committed.

    The registry, aliases and institutions are worked out once for all of them.
    Lines are classified without the ledgers, so the months to come are
    classified, one after the other, while a month before them is closed.
    """
    if not months:
        raise ValueError("no months to close")
    known = directory(tables, months, new_workspace(tables.spark, "directory").materialize, policy)
    closed = []

    def classify(month: str) -> MonthPipeline:
        pipeline = month_pipeline(tables, month, policy, rate_overrides, known)
        pipeline.classified  # stores the lines
        return pipeline

    ahead = ThreadPoolExecutor(1)
    try:
        for m, classified in [(m, ahead.submit(classify, m)) for m in months]:
            opened, start = opening_tables(tables, ws, m)
            run_id = f"{run_prefix}-{normalize_month(m)}"
            closed.append(close_month(opened, m, ws, run_id, policy, rate_overrides, classified.result()))
            commit_close(closed[-1], ws, start)
    finally:
        ahead.shutdown(cancel_futures=True)
    return closed


def close_months(tables: BillingTables, months: Sequence[str], ws: Workspace, **options) -> ClosedMonth:
    """Close months in order (see `close_each_month`); the last of them."""
    return close_each_month(tables, months, ws, **options)[-1]


def month_range(first: str, last: str) -> list[str]:
    out, m = [], normalize_month(first)
    last = normalize_month(last)
    while m <= last:
        out.append(m)
        m = shift_month(m, 1)
    return out


def replay_from_month(
    tables: BillingTables,
    from_month: str,
    through_month: str,
    ws: Workspace,
    run_prefix: str | None = None,
    policy: BillingPolicy = DEFAULT_POLICY,
) -> ClosedMonth:
    """Re-close `from_month` (with corrected inputs in `tables`) and every later month.

    The replay starts from the ledgers committed before `from_month`, so the
    corrected month and every month after it see consistent state. Without a
    `run_prefix` each replay gets run ids of its own.
    """
    prefix = run_prefix or f"replay-{uuid.uuid4().hex[:8]}"
    return close_months(tables, month_range(from_month, through_month), ws, run_prefix=prefix, policy=policy)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
