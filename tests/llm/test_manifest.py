"""Merkle manifests against a tree that is built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from billforge.llm.manifest import FIELDS, check_documents, dataset_manifest
from tests.conftest import data_dir


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def tree(nodes, fanout):
    """Root, and for each leaf the siblings on its way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for i in groups[at]:
                    proofs[i].append("".join(nodes[k] for k in run if k != at))
        nodes, groups = [sha(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in groups[k]] for run in runs]
    return nodes[0], proofs


def by_hand(rows, fanout):
    langs = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        langs.setdefault(row.lang, []).append(row)
    names = sorted(langs, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in langs[s]], fanout) for s in names}
    root, tops = tree([trees[s][0] for s in names], fanout)
    return sorted(
        (repr(r.doc_id), leaf(r), trees[s][0], root, "".join(trees[s][1][i]) + "".join(tops[k]))
        for k, s in enumerate(names) for i, r in enumerate(langs[s])
    )


def listed(manifest):
    return sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, "".join((s.left + s.right).hex() for s in r.proof)) for r in manifest.collect())


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("doc_id % 7 = 0 OR lang IS NULL")
    assert listed(dataset_manifest(docs, fanout)) == by_hand(docs.collect(), fanout)


def test_changed_and_lost_rows_are_found(spark):
    rows = [(1, "s", "en", 1, "a"), (2, None, "en", None, None), (3, "s", "en", 3, ""), (3, "s", "en", 3, ""), (None, "s", None, 0, "é"), (9, "s", "fr", 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("place", F.lit("clash"))
    manifest = dataset_manifest(docs)
    assert listed(manifest) == by_hand(docs.collect(), 2)
    assert all(r.verified and r.folded_root == r.root for r in check_documents(docs, manifest).collect())
    changed = docs.where("doc_id IS NULL OR doc_id <> 9").withColumn("text", F.when(F.col("doc_id") == 1, "b").otherwise(F.col("text")))
    bad = {r.doc_id: r.folded_root for r in check_documents(changed, manifest).where("NOT verified").collect()}
    assert set(bad) == {1, 9} and bad[9] is None and bad[1] is not None


def test_small_manifests(spark):
    docs = spark.createDataFrame([(5, "s", "en", 1, "a")], "doc_id long, source string, lang string, n_chars long, text string")
    only = dataset_manifest(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert dataset_manifest(docs.limit(0)).count() == 0
