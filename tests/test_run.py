"""The monthly run writes every report and one statement file per payable PI."""

from pyspark.sql import functions as F

from billforge.operators import enrich, reports
from billforge.plans import run
from billforge.plans.close import close_month, closed_lines
from billforge.plans.jobs import load_tables
from billforge.plans.run import run_billing_month
from billforge.plans.store import new_workspace
from billforge.policy import BillingPolicy
from billforge.sinks import statements as statement_sink
from tests.conftest import data_dir
from tests.helpers import rows_of

MONTH = "2025-06"


def test_months_in_a_row_share_names_and_are_classified_ahead(spark, monkeypatch):
    resolved, classified, begun = [], [], []

    def noted(module, name, note):
        function = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *given: (note(*given), function(*given))[1])

    noted(enrich, "alias_resolution", lambda aliases: resolved.append(aliases))
    noted(run, "month_pipeline", lambda tables, month, *rest: classified.append(month))
    noted(run, "commit_close", lambda *closed: begun.append(len(classified)))
    closed = run.close_each_month(load_tables(spark, data_dir("sf0.001")), ["2025-06", "2025-07"], new_workspace(spark, "row"))
    assert len(resolved) == 1
    assert begun == [2, 2]  # July's lines were begun before June's ledgers counted
    july = closed[0].pipeline.tables.with_ledgers(closed[0].credit_ledger, closed[0].prepay_debits)
    alone = close_month(july, "2025-07", new_workspace(spark, "alone"))
    assert rows_of(closed_lines(closed[1])) == rows_of(closed_lines(alone))


def test_run_writes_statements_and_reruns_from_its_record(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    # A small per-task bound so the statement write is spread over several tasks.
    policy = BillingPolicy(statements_per_task=7)
    ws = new_workspace(spark, "test-run")
    first = {r.artifact: r.rows for r in run_billing_month(tables, MONTH, ws.root, "r1", policy).collect()}

    check_ws = new_workspace(spark, "test-run-check")
    closed = close_month(tables, MONTH, check_ws, "check", policy)
    pieces = statement_sink.statement_pieces(reports.report_pi_statements(closed.lines, policy), closed.lines, MONTH)
    expected = {r.pi: r.html for r in statement_sink.whole_statements(pieces).collect()}
    assert first["render_statements"] == len(expected) > 0

    folder = ws.path("statements", MONTH, "run_id=r1")
    written = (
        spark.read.text(folder, wholetext=True)
        .groupBy("document")
        .agg(F.count("*").alias("files"), F.first("value").alias("html"))
        .join(spark.read.parquet(f"{folder}/_manifest"), "document")
        .collect()
    )
    assert {r.pi for r in written} == set(expected)
    assert all(r.files == 1 for r in written)
    assert all(r.html.rstrip("\n") == expected[r.pi] for r in written)

    assert first["report_billable"] == reports.report_billable(closed.lines).count()
    again = {r.artifact: r.rows for r in run_billing_month(tables, MONTH, ws.root, "r1", policy).collect()}
    assert again == first
