"""What stops a close, what a close leaves behind, and how its reports are written."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.text import dollar_text
from billforge.operators.checks import BillingCheckError
from billforge.operators.prepay import account_history
from billforge.plans import jobs
from billforge.plans.close import close_month
from billforge.plans.pipeline import MonthPipeline
from billforge.plans.store import Workspace, new_workspace
from billforge.policy import DEFAULT_POLICY
from billforge.sinks import reports as report_sink
from billforge.sources.rates import rates_as_of
from billforge.sources.tables import load_tables, read_table
from billforge.sources.usage import ORDER, MissingColumnsError, with_order
from tests.conftest import data_dir
from tests.helpers import rows_of

MONTH = "2025-06"


@pytest.mark.parametrize(("name", "dropped"), [("usage_lines", ["pi", "cost"]), ("credit_ledger", ["used_1", "used_2"])])
def test_missing_columns_are_all_named(spark, tmp_path, name, dropped):
    spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").drop(*dropped).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnsError, match=", ".join(dropped)):
        read_table(spark, str(tmp_path), name)


def test_only_a_null_cost_that_a_budget_reaches_stops_the_close(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    lines = jobs.apply_prepayments(spark, data_dir("sf0.001"))
    credited = jobs.apply_new_pi_credit(spark, data_dir("sf0.001")).filter("credit_code = '0002'").orderBy("source_file", "line_no").first()
    free = (
        jobs.close_billing_month(spark, data_dir("sf0.001"))
        .filter("NOT is_billable AND group_name IS NULL AND credit IS NULL").orderBy("source_file", "line_no").first()
    )
    assert lines.count() == tables.usage.filter(F.col("feed_month") == MONTH).count()

    def without_cost(line):
        here = (F.col("source_file") == line.source_file) & (F.col("line_no") == line.line_no)
        usage = tables.usage.withColumn("cost", F.when(~here, F.col("cost")))
        return MonthPipeline(tables.with_usage(usage), MONTH).null_cost_lines().collect()

    assert without_cost(free) == []
    assert [tuple(r) for r in without_cost(credited)] == [(credited.source_file, credited.line_no)]


def test_only_lines_that_a_pi_budget_reaches_go_through_the_pi_passes(spark):
    p = MonthPipeline(load_tables(spark, data_dir("sf0.001")), MONTH)
    key = ["source_file", "line_no"]
    reached = p.discount_input.select(key)
    touched = p.after_subsidy.filter("_su_touched OR _new_touched OR _sub_touched").select(key)
    assert reached.count() < p.classified.count() == p.after_subsidy.count()
    assert not touched.isEmpty() and touched.exceptAll(reached).isEmpty()


def test_pi_passes_stop_between_chunks_only_if_a_pi_has_more_lines(spark):
    found = {}
    for chunk_lines in (3, 1_000_000):
        policy = replace(DEFAULT_POLICY, chunk_lines=chunk_lines)
        p = MonthPipeline(load_tables(spark, data_dir("sf0.001")), MONTH, policy, materialize=new_workspace(spark, "chunks").materialize)
        found[p.discount_input.is_cached] = rows_of(p.discounted.select(*S.FACT_NAMES))
        p.release()
    assert found[True] == found[False]


def test_a_failed_close_writes_nothing(spark, tmp_path):
    with pytest.raises(BillingCheckError):
        close_month(load_tables(spark, data_dir("sf0.001")), "2025-12", Workspace(spark, f"{tmp_path}/billing"))
    assert not os.path.exists(f"{tmp_path}/billing")


def test_closing_checks_count_what_stops_a_close(spark):
    clean = {r.check: r.violations for r in jobs.closing_checks(spark, data_dir("sf0.001")).collect()}
    assert len(clean) == 8 and not any(clean.values())
    odd = {r.check: r.violations for r in jobs.closing_checks(spark, data_dir("odd")).collect()}
    assert odd["unregistered_allocations"] == jobs.unregistered_allocations(spark, data_dir("odd"), MONTH).count() > 0


def test_reports_have_one_header_quotes_and_input_order(spark, tmp_path):
    schema = "pi string, rate decimal(21,13), cost decimal(21,2), _rank int, source_file string, line_no long"
    rows = [('b "x", y', "0", "-1.50", 0, "f", 3), (None, "0.0000001", None, 0, "f", 2)]
    report = spark.createDataFrame(rows, schema.replace("decimal(21,13)", "string").replace("decimal(21,2)", "string"))
    report = report.withColumn("rate", F.col("rate").cast("decimal(21,13)")).withColumn("cost", F.col("cost").cast("decimal(21,2)"))
    head = "Manager (PI),Rate,Cost"
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            copies, count = report_sink.publish_report(report, str(tmp_path), "billable", MONTH, "r1")
            assert count == 2
            for _, path in copies:
                assert [tuple(r) for r in report_sink.read_lines(spark, path).orderBy("line").collect()] == [
                    (1, head), (2, ",0.0000001000000,"), (3, '"b ""x"", y",0.0000000000000,-1.50'),
                ]
            assert {r[0] for r in report.select(dollar_text(F.col("rate"))).collect()} == {"$0.0000001000000", "$0.0000000000000"}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    empty = report_sink.write_report(report.limit(0), str(tmp_path), "empty", MONTH)
    assert [r.text for r in report_sink.read_lines(spark, empty).collect()] == [head]


def test_a_published_report_has_one_part_for_each_range_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_sink, "PART_RECORDS", 40)
    lines = spark.range(100).selectExpr("string(id) AS pi", "'f' AS source_file", "id * 37 % 100 AS line_no")
    for name, dealt, given in (("any", False, with_order(lines)), ("dealt", True, report_sink.in_ranges(lines))):
        copies, count = report_sink.publish_report(given.select("pi", *ORDER), str(tmp_path), name, MONTH, "r1", dealt=dealt)
        assert count == 100
        for _, path in copies:
            written = [r.text for r in report_sink.read_lines(spark, path).orderBy("line").collect()]
            assert written == ["Manager (PI)"] + [str(line * 73 % 100) for line in range(100)]
            assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 4  # the header and three ranges


def test_a_rate_override_counts_without_a_rate_in_force(spark):
    rates = spark.createDataFrame([("A", "1", "2025-01", None), ("B", "2", "2025-01", "2025-02")], "name string, value string, from_month string, until_month string")
    assert rows_of(rates_as_of(rates, MONTH, {"A": 0, "B": 3, "C": None})) == [("A", "0"), ("B", "3")]


def test_account_history_adds_up_by_month(spark):
    contacts = spark.createDataFrame([("g",), ("g",), ("h",)], "group_name string")
    money = "group_name string, month string, {0} string"
    credits = spark.createDataFrame([("g", "2025-6", "5.00"), ("g", "2025-06", "5.00"), ("x", "2025-06", "9")], money.format("credit"))
    debits = spark.createDataFrame([("g", "2025-08", "12.50"), ("g", "2026-01", "1"), ("h", "2025-07", "1")], money.format("debit"))
    credits = credits.withColumn("credit", F.col("credit").cast("decimal(21,2)"))
    debits = debits.withColumn("debit", F.col("debit").cast("decimal(21,2)"))
    got = account_history(contacts, credits, debits, "2025-12")
    assert sorted((r.group_name, r.month, float(r.paid), float(r.drawn), float(r.balance)) for r in got.collect()) == [
        ("g", "2025-06", 10.0, 0.0, 10.0), ("g", "2025-08", 0.0, 12.5, -2.5), ("h", "2025-07", 0.0, 1.0, -1.0),
    ]
