"""Mixes by source against a plain computation of the targets."""

import re

from pyspark.sql import functions as F

from billforge.llm.mixing import mix_sources
from tests.conftest import data_dir


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Give what sources at their limit can't take to the others, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        level = rest / (sum(weight[s] for s in free) or 1)
        full = [s for s in free if weight[s] * level > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]


def check(docs):
    rows = mix_sources(docs).collect()
    texts = docs.select("source", "text").collect()
    sizes = {}
    for r in texts:
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    want = shared_out(sizes)
    assert len(rows) == len(texts)
    for source, target in want.items():
        mine = [r for r in rows if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target) < 1e-6 * (1 + target) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 0.5 + 1e-6
        least = int(target // sizes[source]) if sizes[source] else 0
        assert all(least * r.size <= r.taken <= min(3, least + 1) * r.size for r in mine)
        assert sum(r.taken not in (least * r.size, (least + 1) * r.size) for r in mine) <= 1  # one document is cut
    return rows


def test_targets_and_shares_of_given_tables(spark):
    for scale in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
        rows = check(docs)
        again = mix_sources(docs.repartition(5, "text"))
        assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))


def test_small_sources_stop_at_three_times_their_size(spark):
    rows = [(1, "a b c", "x"), (2, "a " * 400, "y"), (3, None, "z"), (4, "q", None), (4, "q", None), (None, "", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    taken = {(r.source, r.taken) for r in check(docs)}
    assert ("x", 9) in taken and ("z", 0) in taken and (None, 3) in taken
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.where("doc_id = 3")).collect()] == [0]


def test_better_documents_come_first(spark):
    text = F.concat(F.lit("w w w w "), F.col("id").cast("string"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    mixed = mix_sources(docs, quality=F.when(F.col("doc_id") % 4 < 2, 9.0).otherwise(1.0))
    share = {r.good: r.n for r in mixed.where("source = '0' AND taken > 0").groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(F.count("*").alias("n")).collect()}
    assert share[True] > 1.5 * share[False]
