"""Closed months stay as they are, and every month starts from the right ledgers."""

import random

import pytest
from pyspark.sql import functions as F

from billforge.operators.checks import BillingCheckError, require_empty
from billforge.operators.enrich import alias_resolution
from billforge.operators.reports import report_pi_statements
from billforge.plans.close import close_month, commit_close, opening_tables
from billforge.plans.run import run_billing_month
from billforge.plans.store import LateCommitError, LedgerStore, Workspace, new_attempt
from billforge.sinks.statements import statement_pieces, whole_statements, write_statements
from billforge.sources.aliases import read_aliases
from billforge.sources.tables import load_tables
from tests.conftest import data_dir


def _commit(store, run, month, note):
    """Commit a made-up ledger that says which close wrote it."""
    start, attempt = store.start(month), new_attempt(run)
    for name in ("credit_ledger", "prepay_debits"):
        store.write_version(name, store.spark.createDataFrame([(note,)], "note string"), attempt)
    store.commit(run, month, attempt, start)


def _reads(store, month):
    opening = store.opening(store.start(month))
    return opening and opening["credit_ledger"].first().note


def test_a_month_closed_again_changes_later_months_only_by_a_replay(spark, tmp_path):
    store = LedgerStore(spark, f"{tmp_path}/ledgers")
    assert _reads(store, "2025-06") is None and store.outdated() == []
    _commit(store, "june", "2025-06", "june")
    _commit(store, "july", "2025-07", "july")
    assert _reads(store, "2025-06") is None and _reads(store, "2025-07") == "june"
    _commit(store, "june-2", "2025-06", "june again")
    assert _reads(store, "2025-08") == "july" and store.outdated() == ["2025-07"]
    assert _reads(store, "2025-07") == "june again"
    _commit(store, "july-2", "2025-07", "july again")
    assert _reads(store, "2025-08") == "july again" and store.outdated() == []


def test_of_two_closes_with_the_same_start_one_fails_and_loses_nothing(spark, tmp_path):
    store = LedgerStore(spark, f"{tmp_path}/ledgers")
    start = store.start("2025-06")
    _commit(store, "first", "2025-06", "first")
    late = new_attempt("second")
    for name in ("credit_ledger", "prepay_debits"):
        store.write_version(name, spark.createDataFrame([("second",)], "note string"), late)
    with pytest.raises(LateCommitError, match="run it again"):
        store.commit("second", "2025-06", late, start)
    assert _reads(store, "2025-07") == "first" and len(store.commits()) == 1
    assert store.read_version("credit_ledger", late).first().note == "second"


def test_a_refused_close_leaves_the_committed_month_alone(spark, tmp_path):
    tables, ws = load_tables(spark, data_dir("sf0.001")), Workspace(spark, f"{tmp_path}/billing")
    first = run_billing_month(tables, "2025-06", ws.root, "june")
    lines = spark.read.parquet(ws.path("lines", "month=2025-06", ws.ledgers().committed("june").attempt))
    cost = lines.agg(F.sum("cost")).first()[0]
    cheap = tables.with_usage(tables.usage.withColumn("cost", F.lit(1).cast("decimal(21,2)")))
    with pytest.raises(ValueError, match="committed"):
        close_month(cheap, "2025-06", ws, "june")
    with pytest.raises(ValueError, match="closed 2025-06"):
        run_billing_month(tables, "2025-08", ws.root, "june")
    again = run_billing_month(cheap, "2025-06", ws.root, "june")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    opened, start = opening_tables(cheap, ws, "2025-06")
    commit_close(close_month(opened, "2025-06", ws, "june-2"), ws, start)
    assert lines.agg(F.sum("cost")).first()[0] == cost
    assert ws.ledgers().start("2025-07").after == 2


def test_failed_checks_list_all_rows_in_files(spark):
    found = spark.range(100_000).select((F.col("id") * 7919 % 100_000).alias("line_no"), F.lit(None).cast("string").alias("pi"))
    with pytest.raises(BillingCheckError, match="100000 rows") as failure:
        require_empty("null cost", found)
    assert len(str(failure.value)) < 1000
    listed = [r.line_no for r in spark.read.json(failure.value.listings["null cost"]).select("line_no").toLocalIterator()]
    assert listed == list(range(100_000))


def test_alias_chains_equal_a_pass_through_the_file(spark):
    draw = random.Random(4)
    for size in (3, 12, 40):
        names = [f"p{i}" for i in range(size)]
        lines = [",".join(draw.choice(names) for _ in range(draw.randrange(1, 4))) for _ in range(2 * size)]
        lines += [f"c{i + 1},c{i}" for i in range(size)]
        rows = read_aliases(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
        listed = {}
        for r in sorted(rows.collect()):
            listed.setdefault((r.first_line, r.canonical), set()).add(r.alias)
        want = {}
        for alias in {a for found in listed.values() for a in found}:
            pi = alias
            for (_, canonical), found in sorted(listed.items()):
                pi = canonical if pi in found else pi
            want[alias] = pi
        assert {r.alias: r.canonical for r in alias_resolution(rows).collect()} == want
        assert want["c0"] == f"c{size}"


def test_every_pi_gets_a_document_of_its_own(spark, tmp_path):
    tables, ws = load_tables(spark, data_dir("sf0.001")), Workspace(spark, str(tmp_path))
    lines = close_month(tables, "2025-06", ws, "one").lines
    one = lines.where("is_billable AND NOT missing_pi").orderBy("source_file", "line_no").limit(1).drop("pi", "institution", "line_no")
    # Two made-up PIs whose document names are equal; the second has several thousand lines.
    pis = spark.createDataFrame([("a b", 1), ("a+b", 2500)], "pi string, n int").select("pi", F.explode(F.sequence(F.lit(1), "n")).alias("line_no"))
    made = one.crossJoin(pis.withColumn("line_no", F.col("line_no").cast("long"))).withColumn("institution", F.lit("U")).select(*lines.columns)
    pieces = statement_pieces(report_pi_statements(made), made, "2025-06")
    assert write_statements(pieces, f"{tmp_path}/documents") == 2
    manifest = {r.pi: r for r in spark.read.parquet(f"{tmp_path}/documents/_manifest").collect()}
    assert manifest["a b"].doc_name == manifest["a+b"].doc_name
    for r in whole_statements(pieces).collect():
        written = "".join(p.value for p in spark.read.text(f"{tmp_path}/documents/document={manifest[r.pi].document}").collect())
        assert written == r.html and r.html.endswith("</html>") and r.html.count("<tr>") == {"a b": 2, "a+b": 2501}[r.pi]


def test_documents_are_files_without_company_and_replace_older_ones(spark, tmp_path):
    # Made-up documents; the first has two pieces.
    rows = [("a", "U_a", 0, "<p>é"), ("a", "U_a", 1, "</p>"), ("b", "U_b", 0, "<p></p>")]
    pieces = spark.createDataFrame(rows, "pi string, doc_name string, piece long, html string")
    assert write_statements(pieces, f"{tmp_path}/documents") == 2
    assert write_statements(pieces.where("pi = 'a'"), f"{tmp_path}/documents") == 1
    (only,) = (tmp_path / "documents").glob("document=*")
    assert [(p.name, p.read_text("utf-8")) for p in only.iterdir()] == [("part-00000000.txt", "<p>é\n</p>\n")]


def test_documents_reach_filesystems_that_only_spark_opens(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.letters.link./out", f"file://{tmp_path}")
    pieces = spark.createDataFrame([("a", "U_a", 0, "<p></p>")], "pi string, doc_name string, piece long, html string")
    assert write_statements(pieces, "viewfs://letters/out/documents") == 1
    assert [r.value for r in spark.read.text("viewfs://letters/out/documents").collect()] == ["<p></p>"]
