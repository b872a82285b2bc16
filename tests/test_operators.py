"""Documented cases of the billing operators, on small tables built here."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.months import month_date, months_between_whole
from billforge.operators import checks, classify, discounts, enrich, ledgers, prepay, reports
from billforge.sources import aliases, rules


def test_months_count_whole_calendar_months(spark):
    months = [f"{y}-{m:02d}" for y in (2019, 2020, 2021) for m in range(1, 13)]
    pairs = [(a, b, i - j) for i, a in enumerate(months) for j, b in enumerate(months)] + [("2020-3", "2020-03", 0), ("2020-13", "2020-03", None)]
    df = spark.createDataFrame(pairs, "a string, b string, want int")
    wrong = df.filter(~months_between_whole(month_date(F.col("a")), month_date(F.col("b"))).eqNullSafe(F.col("want")))
    assert wrong.isEmpty()


def test_a_project_is_named_by_all_but_the_last_part(spark):
    cases = {"ocean-waves-f3a9": "ocean-waves", "solo": "solo", "--": "-", "": "", "tail-": "tail", "é-1": "é", None: None}
    df = spark.createDataFrame([(c,) for c in cases], "allocation string")
    assert {r.allocation: r.project for r in enrich.derive_project(df).collect()} == cases


def test_billing_defaults_leave_given_values_alone(spark):
    df = spark.createDataFrame([(D("7.50"), "0005", None), (None, None, D("2"))], "cost decimal(21,2), credit_code string, subsidy decimal(21,2)")
    first, second = enrich.init_billing_columns(df).orderBy(F.col("cost").desc()).collect()
    assert (first.balance, first.pi_balance, first.credit_code, first.subsidy, first.is_course) == (D("7.50"), D("7.50"), "0005", None, False)
    assert (second.balance, second.subsidy, second.is_billable, second.group_used) == (None, D("2.00"), None, None)
    assert {f.name: f.dataType for f in enrich.init_billing_columns(df).schema}["vendor_rate"] == S.MONEY


def test_reports_show_chosen_columns_under_their_headers(spark):
    df = spark.createDataFrame([("p", D("1.00"), "x")], "pi string, cost decimal(21,2), other string")
    report = reports.project_report(df, ["cost", "pi"], {"cost": "Amount"})
    assert report.columns == ["Amount", "Manager (PI)"] and tuple(report.first()) == (D("1.00"), "p")


def test_only_a_changed_second_month_is_a_restatement(spark):
    rows = [("changed", 1, D("5.00")), ("same", 1, D("6.00")), ("was none", 1, D("0.00")), ("first month", 0, D("5.00")), ("new", 1, None)]
    budgets = spark.createDataFrame(rows, "pi string, age int, ledger_used_2 decimal(21,2)")
    ledger = budgets.select("pi", F.lit(6).cast("decimal(21,2)").alias("used_2"))
    assert [tuple(r) for r in checks.audit_credit_restatement(budgets, ledger).collect()] == [("changed", D("5.00"), D("6.00"))]


def test_longest_domain_suffix(spark):
    domains = spark.createDataFrame(
        [("bayview.edu", "Bayview University"), ("med.bayview.edu", "Bayview Medical")], "domain string, display_name string"
    )
    # Made-up addresses for the test.
    pis = spark.createDataFrame(
        [("a@x.y.bayview.edu",), ("b@z.med.bayview.edu",), ("c@edu",), ("d@Bayview.EDU",), (None,)], "pi string"
    ).withColumn("institution", F.lit("kept"))
    got = {r.pi: r.institution for r in enrich.assign_institution(pis, domains).collect()}
    assert got == {
        "a@x.y.bayview.edu": "Bayview University",
        "b@z.med.bayview.edu": "Bayview Medical",
        "c@edu": "",
        "d@Bayview.EDU": "",
        None: "kept",
    }
    by_domain = enrich.assign_institution_by_domain(pis, domains, pis)
    assert {r.pi: r.institution for r in by_domain.collect()} == got
    assert "hashpartitioning(pi" not in by_domain._jdf.queryExecution().toString()  # the lines stay where they are


def test_alias_chains_resolve_forwards(spark):
    # Made-up alias file lines for the test.
    lines = spark.createDataFrame(
        [(1, "Manager,Alias"), (2, "pi1,pi1_1,pi1_2\r"), (3, "new1,pi1"), (4, "old,new1 "), (5, "pi1,pi1_3")],
        "line_no long, line string",
    )
    res = enrich.alias_resolution(aliases.read_aliases(lines))
    usage = spark.createDataFrame([("pi1_1",), ("pi1_3",), ("pi1_2",), ("new1",), ("other",), (None,)], "pi string")
    got = [r.pi for r in enrich.resolve_aliases(usage, res).collect()]
    # line 5 replaces pi1's aliases (first_line stays 2), so pi1_1/pi1_2 no longer
        # resolve; the stripped line 4 lists new1, so pi1_3 -> pi1 -> new1 -> old.
    assert sorted(got, key=str) == sorted(["pi1_1", "old", "pi1_2", "old", "other", None], key=str)


def test_split_policy(spark):
    pol = spark.createDataFrame(
        [("a", None), ("b", ["Free CPU"]), ("c", [])], "username string, non_billed_su_types array<string>"
    )
    got = sorted(tuple(r) for r in rules.split_pi_policy(pol).collect())
    assert got == [("a", True, None), ("b", False, "Free CPU")]


def test_project_rules_for_month(spark):
    pr = spark.createDataFrame(
        [
            ("ended", "2023-01", "2023-07", None, None),
            ("clusterrule", None, None, None, [("c1", "2023-01", "2023-09"), ("c2", None, None)]),
            ("always", None, None, True, None),
        ],
        S.PROJECT_RULES_SCHEMA,
    )
    got = sorted(tuple(r) for r in rules.active_project_rules(pr, "2023-09").collect())
    assert got == [("always", None, False, True), ("clusterrule", "c1", True, False), ("clusterrule", "c2", False, False)]


def test_billable_override_and_courses(spark):
    usage = spark.createDataFrame(
        [("p1", "c1", "x@a", True, "Free U"), ("p1", "c2", "x@a", False, "Free U"), ("p2", "c1", "y@b", False, "Paid U"),
         ("p3", "ktest", "z@c", False, "Paid U")],
        "allocation string, cluster string, pi string, is_course boolean, institution string",
    )
    active = spark.createDataFrame([("P1", "c2", True, True)], "name string, cluster string, timed boolean, override boolean")
    pol = spark.createDataFrame([], "username string, nonbillable boolean, su_type string")
    inst = spark.createDataFrame([("Free U", None, None, None, True)], S.INSTITUTIONS_SCHEMA)
    got = [r.is_billable for r in classify.flag_billable(usage, active, pol, inst).orderBy("pi", "cluster").collect()]
    assert got == [False, True, True, False]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "k string, pos long, cost decimal(21,2), pi_balance decimal(21,2), balance decimal(21,2), "
                                       "credit decimal(21,2), credit_code string, subsidy decimal(21,2), e boolean")


def test_su_credit_stacks_code(spark):
    d = _lines(spark, [("p", 0, D("100"), D("90"), D("90"), D("10"), "0003", D("0"), True)])
    out = discounts.apply_credit_pass(d, "k", F.lit(D("100")), F.col("e"), ["pos"], None, "_su", "0005").first()
    assert (out.credit, out.credit_code, out.balance, out.pi_balance) == (D("100.00"), "0003,0005", D("0.00"), D("0.00"))


def test_subsidy_lowers_only_pi_balance(spark):
    d = _lines(spark, [("p", i, D("40"), D("40"), D("40"), None, None, D("0"), True) for i in range(4)])
    out = discounts.apply_subsidy_pass(d, "k", F.lit(D("100")), F.col("e"), ["pos"], None).orderBy("pos").collect()
    assert [r.subsidy for r in out] == [D("40.00"), D("40.00"), D("20.00"), D("0.00")]
    assert [r.balance for r in out] == [D("40.00")] * 4


def test_prepayment_draws_group_balance(spark):
    d = spark.createDataFrame(
        [("g", 0, D("1000"), D("2000"), None, None), ("g", 1, D("2000"), D("2500"), None, None),
         (None, 2, D("5"), D("5"), None, None)],
        "group_name string, pos long, pi_balance decimal(21,2), balance decimal(21,2), group_used decimal(21,2), group_balance decimal(21,2)",
    )
    opening = spark.createDataFrame([("g", D("1500"))], "group_name string, opening decimal(21,2)")
    out = {r.pos: r for r in prepay.apply_prepayments(d, opening, ["pos"], None).collect()}
    assert [out[0].group_used, out[1].group_used] == [D("1000.00"), D("500.00")]
    assert [out[0].balance, out[1].balance] == [D("1000.00"), D("2000.00")]
    assert out[0].group_balance == D("0.00") and out[2].group_used is None and out[2].group_balance is None


def test_credit_ledger_upsert(spark):
    ledger = spark.createDataFrame(
        [("old", "2024-01", D("1000"), D("1000"), D("0")), ("age1", "2025-05", D("1000"), D("600"), D("9")),
         ("rerun", "2025-06", D("1000"), D("1000"), D("0"))],
        S.CREDIT_LEDGER_SCHEMA,
    )
    budgets = spark.createDataFrame(
        [("age1", 1, True), ("rerun", 0, True), ("new0", 0, False)], "pi string, age int, has_eligible boolean"
    )
    spent = spark.createDataFrame([("age1", D("400")), ("rerun", D("200"))], "pi string, spent decimal(21,2)")
    got = {r.pi: tuple(r)[1:] for r in ledgers.upsert_credit_ledger(ledger, budgets, spent, "2025-06", "200.00").collect()}
    assert got["old"] == ("2024-01", D("1000.00"), D("1000.00"), D("0.00"))
    assert got["age1"] == ("2025-05", D("1000.00"), D("600.00"), D("400.00"))
    assert got["rerun"] == ("2025-06", D("200.00"), D("200.00"), D("0.00"))
    assert got["new0"] == ("2025-06", D("0.00"), D("0.00"), D("0.00"))


def test_debit_upsert_replaces_month_entry(spark):
    debits = spark.createDataFrame(
        [(1, "2025-05", "g", D("200")), (2, "2025-06", "g", D("2000"))], S.PREPAY_DEBITS_SCHEMA
    )
    spent = spark.createDataFrame([("g", D("1000")), ("h", D("5")), ("z", D("0"))], "group_name string, spent decimal(21,2)")
    got = sorted(tuple(r) for r in ledgers.upsert_prepay_debits(debits, spent, "2025-06").collect())
    assert got == [(1, "2025-05", "g", D("200.00")), (2, "2025-06", "g", D("1000.00")), (3, "2025-06", "h", D("5.00"))]


def test_unregistered_allocations(spark):
    reg = spark.createDataFrame([("P1", "A"), ("P2", "A")], "allocation_name string, cluster string")
    usage = spark.createDataFrame(
        [("P1", "A", True), ("P1", "B", True), ("P2", "A", True), ("P4", "A", True), ("P5", "A", False)],
        "allocation string, cluster string, passes boolean",
    )
    got = sorted(tuple(r) for r in checks.unregistered_allocations(usage, reg).collect())
    assert got == [("P1", "B"), ("P4", "A")]


def test_vendor_charge_first_match(spark):
    usage = spark.createDataFrame([("K8s GPU-A100", 100), ("CPU", 432), ("VM GPU-H100", 10)], "su_type string, su_hours long")
    rates = {"Vendor GPU-A100 Charge": "1", "Vendor GPU-H100 Charge": "2.5"}
    got = [r.vendor_charge for r in enrich.vendor_charges(usage, rates).collect()]
    assert got == [D("100.00"), D("0.00"), D("25.00")]


def test_statement_totals_and_blank_group_columns(spark):
    base = {c: None for c in S.FACT_NAMES}
    rows = []
    for i, (pi, cost, group) in enumerate([("a", "100", "g"), ("a", "200", None), ("b", "700", None)]):
        r = dict(base, source_file="usage/2025-06/feeds/kprod 2025-06.csv", line_no=i + 2, pi=pi, cost=D(cost),
                 balance=D(cost), is_billable=True, missing_pi=False, group_name=group)
        rows.append(r)
    schema = ", ".join(f"{c} {S.TYPES[c].simpleString()}" if c in S.TYPES else f"{c} {'bigint' if c == 'line_no' else 'string'}"
                       for c in S.FACT_NAMES)
    facts = spark.createDataFrame([tuple(r[c] for c in S.FACT_NAMES) for r in rows], schema)
    st = {(r.pi_key, r.line): r for r in reports.report_pi_statements(facts).collect()}
    assert st[("a", 3)].invoice_month == "Total" and st[("a", 3)].cost == "$300.00"
    assert st[("b", 2)].cost == "$700.00" and not st[("b", 1)].has_prepay and st[("b", 1)].group_name == ""
    assert st[("a", 1)].group_name == "g" and st[("a", 2)].group_name == ""
