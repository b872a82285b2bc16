"""Strict settlement of prepaid groups, and ledgers against billing lines."""

from decimal import Decimal

from billforge.operators.ledgers import reconcile_ledgers, upsert_prepay_debits
from billforge.plans import jobs
from tests.conftest import data_dir
from tests.helpers import rows_of


def test_a_group_that_spends_nothing_loses_its_old_debit(spark):
    debits = spark.createDataFrame(
        [(1, "2025-06", "a", Decimal(5)), (2, "2025-6", "b", Decimal(6)), (3, "2025-05", "b", Decimal(7))],
        "line_no long, month string, group_name string, debit decimal(21,2)",
    )
    spent = spark.createDataFrame([("a", Decimal(9)), ("b", Decimal(0))], "group_name string, spent decimal(21,2)")
    kept = upsert_prepay_debits(debits, spent, "2025-06")
    cleared = upsert_prepay_debits(debits, spent, "2025-06", clear_unspent=True)
    assert [(r.line_no, int(r.debit)) for r in kept.orderBy("line_no").collect()] == [(1, 9), (2, 6), (3, 7)]
    assert [(r.line_no, int(r.debit)) for r in cleared.orderBy("line_no").collect()] == [(1, 9), (3, 7)]


def test_ledgers_are_compared_by_month(spark):
    used = spark.createDataFrame(
        [("2025-12", "new_pi_credit", "p", Decimal(10)), ("2026-01", "prepay", "g", Decimal(3)), ("2026-01", "subsidy", "p", Decimal(1))],
        "month string, kind string, key string, used decimal(21,2)",
    )
    ledger = spark.createDataFrame(
        [("p", "2025-12", Decimal(10), Decimal(4)), ("q", "2025-1", Decimal(8), Decimal(8)), (None, None, None, None)],
        "pi string, first_invoice_month string, used_1 decimal(21,2), used_2 decimal(21,2)",
    )
    debits = spark.createDataFrame([("2026-1", "g", Decimal(5))], "month string, group_name string, debit decimal(21,2)")
    assert rows_of(reconcile_ledgers(used, ledger, debits)) == [
        ("new_pi_credit", "2025-12", "p", "1E+1", "1E+1", "0"),
        ("new_pi_credit", "2026-01", "p", "0", "4", "4"),
        ("prepay", "2026-01", "g", "3", "5", "2"),
    ]


def test_draws_of_a_group_add_up_to_its_debit(spark):
    rows = jobs.settle_prepaid_groups(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.payable_lines <= r.lines for r in rows)
    assert any(r.payable_lines < r.lines for r in rows)
    for group in {r.group_name for r in rows}:
        mine = [r for r in rows if r.group_name == group]
        used = sum(r.used for r in mine)
        assert {r.group_debit for r in mine} == {used if used > 0 else None}
        assert len({r.group_balance for r in mine}) == 1
