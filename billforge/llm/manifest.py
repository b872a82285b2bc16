"""Manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each.

Rows become leaves of a tree for each language, and the roots of these trees
are the leaves of one more. Every level is a table. Each node is joined with
the others of its run by their computed places, and the first of a run then
gives the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm.ordered import running_totals
from billforge.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2


def _steps(proof: Column | str) -> Column:
    """A proof, or one without steps where there is none."""
    return F.coalesce(proof, F.array().cast("array<struct<left: binary, right: binary>>"))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def _hex(node: Column) -> Column:
    return F.lower(F.hex(node))


def leaf(*columns: str) -> Column:
    """Digest of a row: each value with its length before it, so that no two rows look alike; null is `-`."""
    values = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda node, step: digest(_hex(step["left"]), node, _hex(step["right"])))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the digests before (`left`) and after (`right`) each node in its run of `fanout` places."""
    slot = F.col("place") % fanout
    found = nodes
    for step in range(1, fanout):
        # For pairs the other place differs in the last bit; else it is some slots on, round the run.
        other = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + step) % fanout
        near = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("node").alias(f"_node{step}"))
        found = found.join(near, F.col("tree").eqNullSafe(F.col("_tree")) & (other == F.col("_place")), "left").drop("_tree", "_place")
    empty = F.lit(b"")
    # Sibling `step` stands after the node unless its slot went round to the front of the run.
    left = [F.when(slot + s >= fanout, F.col(f"_node{s}")) for s in range(1, fanout)]
    right = [F.when(slot + s < fanout, F.col(f"_node{s}")) for s in range(1, fanout)]
    return found.select(
        "tree", "place", "size", "node",
        F.concat(*[F.coalesce(x, empty) for x in left]).alias("left"),
        F.concat(*[F.coalesce(x, empty) for x in right]).alias("right"),
    )


def merkle_trees(nodes: DataFrame, fanout: int = FANOUT) -> tuple[DataFrame, DataFrame]:
    """Build a tree over the nodes of each `tree`: its roots, and the proofs of its leaves.

    `nodes` has `tree`, `place` (from 0, without gaps), `size` (nodes of the
    tree) and `node` (digest). Returns (`tree`, `root`) and (`tree`, `place`,
    `proof`), where a proof lists from the leaf up which digests stand left
    and right of the node. A single node is its own root and has no proof row.
    """
    levels, roots = [], nodes.where("size = 1").select("tree", F.col("node").alias("root"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level = stored(_with_siblings(nodes.where("size > 1"), fanout), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            F.unhex(digest(*[_hex(F.col(c)) for c in ("left", "node", "right")])).alias("node"),
        )
        roots = roots.union(nodes.where("size = 1").select("tree", F.col("node").alias("root")))
        largest = -(-largest // fanout)
    proofs = None
    for level in reversed(levels):
        step = F.array(F.struct("left", "right"))
        if proofs is None:
            proofs = level.select("tree", "place", step.alias("proof"))
            continue
        above = proofs.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("proof").alias("_proof"))
        up = F.floor(F.col("place") / fanout)
        proofs = level.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (up == F.col("_place")), "left").select(
            "tree", "place", F.concat(step, _steps("_proof")).alias("proof")
        )
    if proofs is None:
        proofs = nodes.limit(0).select("tree", "place", _steps(F.lit(None)).alias("proof"))
    return roots, proofs


def _leaves(docs: DataFrame) -> DataFrame:
    """Id, language and digest of every row, with `copy`: the earlier rows of the same id, by digest."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), leaf(*FIELDS).alias("leaf"))
    return running_totals(rows, ["doc_id"], [F.col("leaf"), F.col("lang")], {"copy": F.lit(1)})


def dataset_manifest(docs: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """`doc_id`, `copy`, `leaf`, `subroot`, `root` and `proof` of every row of `docs`.

    A language's leaves go by id, and languages by name, null first. `subroot`
    is the root of the row's language and `root` that of the dataset; `proof`
    leads from the leaf to `root` (see `fold`). Rows that repeat an id are
    leaves of their own, told apart by `copy`. Only the columns in FIELDS
    count. An empty table gives an empty manifest.
    """
    leaves = running_totals(_leaves(docs), ["lang"], [F.col("doc_id"), F.col("leaf")], {"place": F.lit(1)})
    leaves = stored(leaves, "leaves")
    sizes = stored(leaves.groupBy(F.col("lang").alias("tree")).agg(F.count("*").alias("size")), "sizes")
    nodes = leaves.select(F.col("lang").alias("_lang"), "place", F.unhex("leaf").alias("node"))
    roots, proofs = merkle_trees(
        nodes.join(sizes, F.col("_lang").eqNullSafe(F.col("tree"))).select("tree", "place", "size", "node"), fanout
    )
    roots = stored(roots, "subroots")
    tops = running_totals(roots, [], [F.col("tree").asc_nulls_first()], {"place": F.lit(1)})
    tops = stored(tops.select(F.col("tree").alias("lang"), "place", F.col("root").alias("node")), "subroots")
    whole, upper = merkle_trees(tops.select(F.lit(0).alias("tree"), "place", F.lit(tops.count()).alias("size"), "node"), fanout)
    root = whole.first()
    above = stored(
        tops.join(upper.select("place", F.col("proof").alias("_upper")), "place", "left").select(
            F.col("lang").alias("_lang"), _hex(F.col("node")).alias("subroot"), _steps("_upper").alias("_upper")
        ),
        "subroots",
    )
    own = proofs.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("proof").alias("_own"))
    return (
        leaves.join(own, F.col("lang").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")), "left")
        .join(above, F.col("lang").eqNullSafe(F.col("_lang")))
        .select(
            "doc_id", "copy", "leaf", "subroot", F.lit(root.root.hex() if root else None).cast("string").alias("root"),
            F.concat(_steps("_own"), "_upper").alias("proof"),
        )
    )


def check_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest's rows with `folded_root`, which the row of `docs` with that id leads to, and `verified`.

    `verified` is true if that is the manifest's root. A row that is gone has
    a null `folded_root`. Rows that repeat an id are compared in the order of
    their digests.
    """
    now = _leaves(docs).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("leaf").alias("_now"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    folded = F.when(F.col("_now").isNotNull(), fold(F.col("_now"), F.col("proof")))
    return (
        manifest.join(now, same, "left").withColumn("folded_root", folded).drop("_id", "_copy", "_now")
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )
