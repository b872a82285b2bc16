"""The chunked window form of the budget spend equals a plain sequential fold."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billforge.operators.allocate import allocate_budget, ordered_position


def fold(rows, budget):
    """Visit a key's eligible rows in order; stop when the remainder is exactly 0."""
    out, remaining = {}, budget
    for rid, b, eligible in rows:
        if not eligible:
            continue
        if remaining == 0:
            break
        applied = min(b, remaining)
        remaining -= applied
        out[rid] = applied
    return out


def random_rows(seed, keys=30, max_rows=25):
    rng = random.Random(seed)
    rows, budgets = [], {}
    rid = 0
    for k in range(keys):
        budgets[k] = Decimal(rng.choice([0, 50, 100, 250, -20, 1000])) + Decimal(rng.randint(0, 99)) / 100
        for pos in range(rng.randint(1, max_rows)):
            b = Decimal(rng.choice([0, 0, 10, 25, 40, 75, -30, 120])) + Decimal(rng.randint(0, 99)) / 100
            rows.append((rid, k, pos, b, rng.random() < 0.8))
            rid += 1
    return rows, budgets


@pytest.mark.parametrize("seed,chunk_rows", [(1, 1000), (2, 3), (3, 1), (4, 7)])
def test_window_equals_fold(spark, seed, chunk_rows):
    rows, budgets = random_rows(seed)
    df = spark.createDataFrame(
        [(rid, k, pos, b, e, budgets[k]) for rid, k, pos, b, e in rows],
        "rid long, k long, pos long, b decimal(21,2), e boolean, budget decimal(21,2)",
    ).repartition(5)
    out = allocate_budget(
        df,
        key="k",
        budget=F.col("budget"),
        balance=F.col("b"),
        order=["pos"],
        eligible=F.col("e"),
        chunk=F.floor(F.col("pos") / chunk_rows),
    )
    got = {r["rid"]: (r["touched"], r["applied"]) for r in out.collect()}
    assert len(got) == len(rows)
    for k in budgets:
        key_rows = sorted((r for r in rows if r[1] == k), key=lambda r: r[2])
        want = fold([(rid, b, e) for rid, _, _, b, e in key_rows], budgets[k])
        for rid, _, _, _, _ in key_rows:
            touched, applied = got[rid]
            if rid in want:
                assert touched and applied == want[rid], (k, rid)
            else:
                assert not touched and applied is None, (k, rid)


def test_documented_cases(spark):
    # Budget 100 over 40, 40, 40, 40 stops mid-line; a negative line refills
    # only before exhaustion; a zero line reached with budget left is touched.
    df = spark.createDataFrame(
        [("a", i, Decimal(v)) for i, v in enumerate(["40", "40", "40", "40"])]
        + [("b", i, Decimal(v)) for i, v in enumerate(["100", "-30"])]
        + [("c", i, Decimal(v)) for i, v in enumerate(["0", "5"])],
        "k string, pos long, b decimal(21,2)",
    )
    out = allocate_budget(df, "k", F.lit(Decimal("100")), F.col("b"), ["pos"])
    got = {(r["k"], r["pos"]): r["applied"] for r in out.collect()}
    assert [got[("a", i)] for i in range(4)] == [Decimal("40.00"), Decimal("40.00"), Decimal("20.00"), None]
    assert [got[("b", i)] for i in range(2)] == [Decimal("100.00"), None]
    assert [got[("c", i)] for i in range(2)] == [Decimal("0.00"), Decimal("5.00")]


def test_null_key_is_its_own_group(spark):
    df = spark.createDataFrame(
        [(None, 0, Decimal("60")), (None, 1, Decimal("60")), ("x", 0, Decimal("60"))],
        "k string, pos long, b decimal(21,2)",
    )
    out = allocate_budget(df, "k", F.lit(Decimal("100")), F.col("b"), ["pos"])
    got = {(r["k"], r["pos"]): r["applied"] for r in out.collect()}
    assert got[(None, 0)] == Decimal("60.00") and got[(None, 1)] == Decimal("40.00")
    assert got[("x", 0)] == Decimal("60.00")


@pytest.mark.parametrize("chunk_rows", [1, 4, 100])
def test_ordered_position_is_dense(spark, chunk_rows):
    rows = [(k, p) for k in range(5) for p in range(0, 3 * (k + 1), 2)]
    df = spark.createDataFrame(rows, "k long, p long").repartition(3)
    out = ordered_position(df, "k", ["p"], chunk=F.floor(F.col("p") / chunk_rows))
    got = sorted((r["k"], r["p"], r["position"]) for r in out.collect())
    want = []
    for k in range(5):
        ps = sorted(p for kk, p in rows if kk == k)
        want += [(k, p, i + 1) for i, p in enumerate(ps)]
    assert got == sorted(want)
