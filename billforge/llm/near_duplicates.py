"""Near-duplicate documents by weighted minwise sketches made of darts.

Every element of a set owns a region as wide as its weight. Darts fall on the
regions at places and ranks that only depend on the element, so two sets are
hit by the same darts where they overlap. A set is sketched by the dart of
lowest rank for each of k coordinates, and two sketches agree at a coordinate
with the probability of the sets' weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billforge.llm import textbatch
from billforge.llm.components import connected_components
from billforge.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xD6E8FEB86659FD93)


def _unit(x: np.ndarray) -> np.ndarray:
    """Values in (0, 1] from the upper bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def dart_sketches(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, k: int) -> np.ndarray:
    """Sketch weighted sets; returns `sets` rows of k dart numbers (0 for an empty set).

    Entry i says that the set `owner[i]` holds `element[i]` with `weight[i]` > 0.
    Darts of an element arrive by rising rank. A set takes those below a bound
    that lets about k (log k + 3) darts in; the few sets with a coordinate that
    was not hit are thrown at again with a bound twice as high.
    """
    sketch = np.zeros(sets * k, np.uint64)
    total = np.bincount(owner, weight, sets)
    bound = k * (math.log(k) + 3) / np.maximum(total, 1e-300)
    open_sets = total > 0
    while open_sets.any():
        pick = open_sets[owner]
        units = np.ceil(weight[pick]).astype(np.int64)
        whose = np.repeat(owner[pick], units)
        unit = np.arange(len(whose)) - np.repeat(np.cumsum(units) - units, units)
        room = np.repeat(weight[pick], units) - unit
        key = textbatch.mix(np.repeat(element[pick], units) + unit.astype(np.uint64) * _PLACE)
        rank = np.zeros(len(key))
        darts = []
        while len(key):
            key = textbatch.mix(key + _STEP)
            rank = rank - np.log(_unit(key))
            near = rank < bound[whose]
            key, rank, whose, room = key[near], rank[near], whose[near], room[near]
            place = textbatch.mix(key ^ _PLACE)
            hit = _unit(textbatch.mix(place)) <= room
            slot = whose * k + (place % np.uint64(k)).astype(np.int64)
            darts.append((slot[hit], rank[hit], key[hit]))
        slot, rank, key = (np.concatenate(x) for x in zip(*darts, strict=True))
        order = np.argsort(-rank)
        sketch[slot[order]] = key[order]  # the last one written is the lowest
        open_sets &= (sketch.reshape(sets, k) == 0).any(axis=1)
        bound = bound * 2
    return sketch.reshape(sets, k)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, offsets in textbatch.texts(batches):
        element, owner = textbatch.shingles(data, offsets, WORDS)
        sketch = dart_sketches(owner, element, np.ones(len(owner)), len(ids), BANDS * ROWS)
        size = np.bincount(owner, minlength=len(ids))
        sums = []
        for salt in (_STEP, _PLACE):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textbatch.mix(element ^ salt), dtype=np.uint64)))
            end = np.cumsum(size)
            sums.append((total[end] - total[end - size]).view(np.int64))
        bands = np.zeros((len(ids), BANDS), np.uint64)
        for i in range(ROWS):
            bands = textbatch.mix(bands * _STEP + sketch[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
        keys = pa.ListArray.from_arrays(
            pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(size, pa.int32()), pa.array(sums[0]), pa.array(sums[1]), keys],
            ["doc_id", "size", "sum_1", "sum_2", "bands"],
        )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, offsets in textbatch.texts(batches):
        element, owner = textbatch.shingles(data, offsets, WORDS)
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(ids)))))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(element.astype(np.uint32).view(np.int32))),
            ],
            ["doc_id", "shingles"],
        )


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose shingle sets have the similarity asked for."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(F.col("common") >= SIMILARITY * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def _sharing_rare_shingles(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of `docs` from different components that can be similar enough.

    Shingles are ordered from rare to common. Similar sets must share one
    among the first fifth of each, and from there on must have enough left to
    reach the overlap asked for. Texts that only share a common original
    differ in their rare shingles, so they do not meet here.
    """
    share = SIMILARITY / (1 + SIMILARITY)
    few = stored(sets.join(docs.select("doc_id"), "doc_id", "left_semi"), "rare")
    listed = few.select("doc_id", F.explode("shingles").alias("s"))
    common = listed.join(listed.groupBy("s").agg(F.count("*").alias("f")).where("f > 1"), "s")
    # Shingles of one document alone would come first, so they count in the place of the others without being sorted.
    mine = Window.partitionBy("doc_id")
    sorted_ = common.select("doc_id", "s", F.row_number().over(mine.orderBy("f", "s")).alias("at"), F.count("*").over(mine).alias("left"))
    sizes = few.select("doc_id", F.size("shingles").alias("n")).join(docs, "doc_id")
    first = sorted_.join(sizes, "doc_id").withColumn("at", F.col("at") + F.col("n") - F.col("left")).drop("left")
    first = stored(first.where(F.col("at") <= F.col("n") - F.ceil(SIMILARITY * F.col("n") - 1e-9) + 1), "first")
    # the smaller set of a pair needs fewer of them
    small = first.where(F.col("at") <= F.col("n") - F.ceil(2 * share * F.col("n") - 1e-9) + 1)
    small = small.select("s", F.col("doc_id").alias("a"), F.col("component").alias("of"), F.col("n").alias("m"), F.col("at").alias("i"))
    enough = 1 + F.least(F.col("n") - F.col("at"), F.col("m") - F.col("i")) >= share * (F.col("n") + F.col("m")) - 1e-9
    met = (F.col("of") != F.col("component")) & (F.col("m") <= F.col("n")) & enough
    both = small.withColumnRenamed("s", "s2")
    return first.join(both, (F.col("s") == F.col("s2")) & met).select("a", F.col("doc_id").alias("b"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every document: `doc_id`, `class_id`, the smallest id of the class.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is 0.8 or more, and a class is what links connect.
    Documents with equal sets are one from the start. For the others, banded
    sketches name the buckets that similar documents share. In a bucket all
    members are first compared with the one that meets most documents, which
    joins copies to their original. Where a bucket still has several classes,
    those of its members that share rare shingles are compared with each
    other. So the comparisons in a large group of copies grow with its size
    and not with its square.

    A null or empty text is in a class of its own. A null id gets no row, and
    of rows that repeat an id each gets one. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    sketches = stored(
        docs.mapInArrow(_sketched, "doc_id long, size int, sum_1 long, sum_2 long, bands array<long>"), "sketches"
    )
    some = sketches.where("size > 0")
    first = some.groupBy("size", "sum_1", "sum_2").agg(F.min("doc_id").alias("first"))
    same = stored(
        some.select("doc_id", "size", "sum_1", "sum_2").join(first, ["size", "sum_1", "sum_2"]).select("doc_id", "first"), "copies"
    )
    leading = same.where("doc_id = first").select("doc_id").distinct()
    member = some.join(leading, "doc_id", "left_semi").select(F.explode("bands").alias("bucket"), "doc_id").distinct()
    shared = member.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    member = member.join(shared, "bucket")
    popular = member.groupBy("doc_id").agg(F.sum("n").alias("met"))
    member = stored(member.drop("n").join(popular, "doc_id"), "buckets")
    # Stored, so that its size is known: while the ids are few, they go to the texts and no text moves.
    wanted = stored(member.select("doc_id").distinct(), "wanted")
    sets = stored(
        docs.join(wanted, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_shingled, "doc_id long, shingles array<int>"),
        "shingles",
    )
    label = member.select("doc_id", "doc_id").distinct().toDF("doc_id", "component")
    links = None
    for centre in (True, False):
        labelled = member.join(label, "doc_id")
        central = F.struct("met", "doc_id", "component")
        hub = labelled.groupBy("bucket").agg(
            F.max(central).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
        ).where("low <> high")
        if centre:
            hub = hub.select("bucket", F.col("hub.doc_id").alias("b"))
            pairs = labelled.join(hub, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
        else:
            mixed = labelled.join(hub.select("bucket"), "bucket").select("doc_id", "component").distinct()
            pairs = _sharing_rare_shingles(mixed, sets)
        found = stored(_similar(pairs.distinct(), sets), "similar")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        linked = stored(connected_components(links), "classes").withColumnRenamed("id", "doc_id")
        label = (
            member.select("doc_id").distinct().join(linked, "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component"))
        )
    classes = same.select("doc_id", "first")
    if links is not None:
        classes = classes.join(linked.withColumnRenamed("doc_id", "first"), "first", "left")
        classes = classes.select("doc_id", F.coalesce("component", "first").alias("class_id"))
    else:
        classes = classes.select("doc_id", F.col("first").alias("class_id"))
    return classes.union(sketches.where("size = 0").select("doc_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those whose class has a smaller id."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every row of the table `documents`."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))
