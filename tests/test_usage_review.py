"""Unbilled usage by month against each month's own classification, and people with several names."""

import random
from collections import Counter
from decimal import Decimal

from billforge.operators.people import people, repeat_credits
from billforge.plans import jobs
from tests.conftest import data_dir


def test_every_month_is_judged_by_its_own_rules(spark):
    folder = data_dir("sf0.01")
    found = jobs.explain_unbilled_usage(spark, folder).collect()
    assert all(r.reasons for r in found)
    assert {w for r in found for w in r.reasons.split(",")} == {"pi", "rule", "cluster", "course", "no_pi"}
    for month in ("2025-02", "2025-06"):
        want = jobs.classify_usage(spark, folder, month).where("NOT is_billable OR missing_pi")
        want = Counter(r.allocation.rsplit("-", 1)[0] for r in want.collect())
        assert want == sum((Counter({r.project: r.lines}) for r in found if r.feed_month == month), Counter())


def test_people_are_linked_through_any_number_of_lines(spark):
    draw = random.Random(1)
    lines = [f" N{i} ,n{i + 1}\r" for i in range(40)] + [",".join(f"x{draw.randrange(90)}" for _ in range(3)) for _ in range(40)] + [" , ,", "y"]
    want = {}
    for line in lines:
        names = {n.strip().lower() for n in line.split(",")} - {""}
        joined = set().union(names, *(want.get(n, {n}) for n in names))
        want.update(dict.fromkeys(joined, joined))
    got = people(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")).collect()
    assert {r.name: r.person for r in got} == {n: min(group) for n, group in want.items()}


def test_only_the_first_credit_of_a_person_is_no_repeat(spark):
    aliases = spark.createDataFrame([(1, "A@x,b@x"), (2, "c@x, B@x"), (3, "d@x,e@x")], "line_no long, line string")
    money = [Decimal(0), Decimal(5)]
    rows = [("a@x", "2025-07", 1, 0), ("b@x", "2025-6", 0, 1), ("C@x", "2025-06", 1, 1), ("d@x", "2025-06", 1, 0), ("e@x", "2025-06", 0, 0), ("z", "2025-06", 1, 1)]
    ledger = spark.createDataFrame(
        [(pi, month, money[a], money[b]) for pi, month, a, b in rows],
        "pi string, first_invoice_month string, used_1 decimal(21,2), used_2 decimal(21,2)",
    )
    got = sorted((r.pi, r.person, r.first_invoice_month, int(r.used), r.repeat) for r in repeat_credits(ledger, aliases).collect())
    assert got == [("C@x", "a@x", "2025-06", 10, False), ("a@x", "a@x", "2025-07", 5, True), ("b@x", "a@x", "2025-06", 5, True)]
