"""Nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives a vector a string of bits, one for the side of each of its
random planes, and keeps the vectors in the order of these strings. A query
descends to its own string in every tree. Then it goes up all trees together
and takes in other branches, those behind the nearest planes first, until the
vectors under the prefixes are enough. Only these are compared with the query.

The sorted strings of a tree are cut into runs, and a run with the queries that
reach it is the work of one task, so no query meets the whole table. The runs
of a query's own strings come first. They tell how near a vector has to be, and
the other runs return only such vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billforge.llm.storage import stored

TREES = 8
#: Strings are as long as it takes to have about this many vectors for each, up to the most bits.
STRING_VECTORS = 16
MOST_BITS = 12
#: A query is compared with about REACH * n ** GROWTH of n vectors, counted once for each tree that finds them.
REACH = 4.5
GROWTH = 0.8
#: Vectors of one run of a tree; fewer in all are one run, which queries see whole.
RUN_VECTORS = 4096
LEAST = 1000
#: Queries whose scores are in memory at once.
QUERIES = 512


class PrefixForest:
    """The trees for vectors of one width: their planes and how many vectors each string has."""

    def __init__(self, width: int, count: int, longest: float, seed: int = 11):
        self.count, self.longest = count, longest
        self.bits = 0 if count < LEAST else min(MOST_BITS, width, round(np.log2(count / STRING_VECTORS)))
        self.trees = TREES if self.bits else 1
        random = np.random.default_rng([seed, width])
        # planes of a tree are at right angles, so that distances behind them add up
        planes = [np.linalg.qr(random.normal(size=(width + 1, width + 1)))[0][:, : self.bits] for _ in range(self.trees)]
        self.planes = np.concatenate(planes, axis=1)
        self.sizes = np.zeros(self.trees << self.bits, np.int64)

    def _sides(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return (np.column_stack((vectors, rest)) @ self.planes).reshape(len(vectors), self.trees, self.bits)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One number for each vector and tree: the string, after those of earlier trees."""
        vectors = vectors / self.longest
        # one more dimension gives all vectors the same length, so that angles follow inner products
        rest = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))
        place = 1 << np.arange(self.bits)[::-1]
        return (self._sides(vectors, rest) > 0) @ place + (np.arange(self.trees) << self.bits)

    def cut(self, sizes: np.ndarray) -> None:
        """Cut the sorted strings into runs, at the strings' edges; a string with many vectors gets several runs."""
        self.sizes = sizes
        self.runs = np.maximum(1, -(-sizes // RUN_VECTORS))
        tree = sizes.reshape(self.trees, -1)
        before = np.cumsum(tree, axis=1) - tree
        alone = self.runs > 1
        fresh = (np.diff(before // RUN_VECTORS, axis=1, prepend=-1) > 0).ravel()  # no run goes on in the next tree
        fresh |= alone | np.concatenate(([False], alone[:-1]))
        self.first_run = np.cumsum(np.where(fresh, np.concatenate(([1], self.runs[:-1])), 0)) - 1

    def own_runs(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """One run for each query and tree: that of the query's own string, or one of them."""
        sides = self._sides(queries, np.zeros(len(queries)))
        string = (sides > 0) @ (1 << np.arange(self.bits)[::-1]) + (np.arange(self.trees) << self.bits)
        return self.first_run[string] + ids[:, None] % self.runs[string]

    def reached(self, queries: np.ndarray, least: int) -> np.ndarray:
        """A table of queries and strings that says which strings' vectors to compare, `least` vectors or more."""
        sides = self._sides(queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries)))
        behind = np.zeros((len(queries), self.trees, 1), np.float32)
        for bit in range(self.bits):  # how far behind planes each prefix lies, one bit longer each time
            far = sides[:, :, bit : bit + 1] ** 2
            one = sides[:, :, bit : bit + 1] > 0
            behind = np.stack((behind + far * one, behind + far * ~one), axis=3).reshape(len(queries), self.trees, -1)
        order = np.argsort(behind.reshape(len(queries), -1), axis=1)
        size = self.sizes[order]
        # a vector counts at most once for each tree
        wanted = max(REACH * self.count**GROWTH, least * self.trees)
        chosen = np.zeros(order.shape, bool)
        np.put_along_axis(chosen, order, np.cumsum(size, axis=1) - size < wanted, axis=1)
        return chosen & (self.sizes > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_width(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Width, rows, ids and matrix of some vectors that have the same width."""
    for batch in batches:
        widths = batch.column("embedding").value_lengths().to_numpy()
        for width in np.unique(widths):
            places = np.flatnonzero(widths == width)
            for i in range(0, len(places), rows):
                some = batch.take(pa.array(places[i : i + rows]))
                yield int(width), some, some.column("vec_id").to_numpy(), _matrix(some.column("embedding"))


def _counted(forests: dict[int, PrefixForest]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {width: np.zeros_like(forest.sizes) for width, forest in forests.items()}
        for width, _, _, matrix in _by_width(batches, 4096):
            sizes[width] += np.bincount(forests[width].strings(matrix).ravel(), minlength=len(sizes[width]))
        for width, size in sizes.items():
            some = np.flatnonzero(size)
            columns = [pa.array(np.full(len(some), width), pa.int32()), pa.array(some, pa.int32()), pa.array(size[some])]
            yield pa.RecordBatch.from_arrays(columns, ["width", "string", "n"])

    return count


def _placed(width: int, run: np.ndarray, string: np.ndarray | None, rows: pa.RecordBatch, strings: pa.Array | None) -> pa.RecordBatch:
    """Rows for the runs; vectors have a string, queries have strings and perhaps a least score."""
    count, query = len(run), string is None
    return pa.RecordBatch.from_pydict({
        "width": pa.array(np.full(count, width), pa.int32()), "run": pa.array(run, pa.int64()), "query": pa.array(np.full(count, query)),
        "string": pa.nulls(count, pa.int32()) if query else pa.array(string, pa.int32()),
        "vec_id": rows.column("vec_id"), "embedding": rows.column("embedding"),
        "strings": strings if query else pa.nulls(count, pa.list_(pa.int32())),
        "least": rows.column("least") if query else pa.nulls(count, pa.float64()),
    })


def _vectors_placed(forests: dict[int, PrefixForest]):
    """Each vector once for each tree, in the run that has its string."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, rows, ids, matrix in _by_width(batches, 4096):
            forest = forests[width]
            for string in forest.strings(matrix).T:
                yield _placed(width, forest.first_run[string] + ids % forest.runs[string], string, rows, None)

    return place


def _queries_placed(forests: dict[int, PrefixForest], enough: int, own: bool):
    """Each query once for each run that it reaches, of its own runs or of the others, with the strings that it reaches there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, rows, ids, matrix in _by_width(batches, 64):
            if width not in forests:
                continue
            forest = forests[width]
            query, string = np.nonzero(forest.reached(matrix, enough))
            times = forest.runs[string]  # all runs of a string that has several
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            query, string = np.repeat(query, times), np.repeat(string, times)
            run = forest.first_run[string] + nth  # in order, as strings are
            some = (forest.own_runs(matrix, ids)[query, string >> forest.bits] == run) == own
            query, string, run = query[some], string[some], run[some]
            start = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(run, prepend=-1) != 0))
            strings = pa.ListArray.from_arrays(pa.array(np.append(start, len(run)), pa.int32()), pa.array(string, pa.int32()))
            yield _placed(width, run[start], None, rows.take(pa.array(query[start])), strings)

    return place


def _compared(k: int):
    """Best vectors of each run for the queries that follow it."""

    def best(run: pa.Table, queries: pa.RecordBatch) -> pa.RecordBatch:
        string, ids = run["string"].to_numpy(), run["vec_id"].to_numpy()
        vectors = _matrix(run["embedding"].combine_chunks())
        asked, wanted = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
        lists = queries.column("strings")
        strings, who = lists.flatten().to_numpy(), np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
        order = np.argsort(strings, kind="stable")
        strings, who = strings[order], who[order]
        score = np.full((len(asked), len(ids)), -np.inf)
        for value in np.unique(strings):
            low, high = np.searchsorted(string, (value, value + 1))
            some = who[slice(*np.searchsorted(strings, (value, value + 1)))]
            score[some, low:high] = wanted[some] @ vectors[low:high].T
        last = max(0, len(ids) - k - 1)  # one more, as a query may find itself
        limit = np.partition(score, last, axis=1)[:, last]
        least = queries.column("least").to_numpy(zero_copy_only=False)
        limit = np.fmax(limit, least)
        # sums in another order may differ in the last bits
        limit -= 1e-12 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
        query, vector = np.nonzero((score >= limit[:, None]) & (score > -np.inf))
        other = asked[query] != ids[vector]
        query, vector = query[other], vector[other]
        exact = (wanted[query] * vectors[vector]).sum(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ids[vector]), pa.array(exact)], ["query_id", "vec_id", "score"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            edges = [*np.flatnonzero(np.any(np.diff(key, axis=0, prepend=-1), axis=1)), len(key)]
            for low, high in zip(edges, edges[1:]):
                width, run, query = key[low]
                if (width, run) != current:
                    current, parts = (width, run), []
                if not query:
                    parts.append(batch.slice(low, high - low))
                elif parts:
                    vectors = pa.Table.from_batches(parts)
                    for i in range(low, high, QUERIES):
                        yield best(vectors, batch.slice(i, min(QUERIES, high - i)))

    return compare


def usable(vectors: DataFrame, number: str = "double") -> DataFrame:
    """`vec_id` and `embedding` of the vectors that can be compared: finite, complete and not zero."""
    infinite = F.lit(float("inf"))
    value = F.col("embedding")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"))
    return rows.where(F.col("vec_id").isNotNull() & whole).dropDuplicates(["vec_id"])


def build_forests(vectors: DataFrame) -> dict[int, PrefixForest]:
    """A forest for each width of `embedding`, with the sizes of its strings: at most 2 ** MOST_BITS numbers a tree."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    widths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    forests = {r.width: PrefixForest(r.width, r.n, r.longest) for r in widths.collect()}
    sizes = {width: np.zeros_like(forest.sizes) for width, forest in forests.items()}
    for r in vectors.mapInArrow(_counted(forests), "width int, string int, n long").groupBy("width", "string").agg(F.sum("n").alias("n")).collect():
        sizes[r.width][r.string] = r.n
    for width, forest in forests.items():
        forest.cut(sizes[width])
    return forests


def _nearest(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # trees find the same vectors
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest vectors found for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`. Nearest is the largest inner
    product, ties go to the smaller id, and a query never finds its own id.
    Vectors that are null, zero or not finite take no part, and only vectors
    of the same width are compared. Of rows that repeat an id, one counts. Of
    equal vectors only the k + 1 smallest ids can be among the nearest, so the
    others stay out of the forest.
    """
    short = all(t.schema["embedding"].dataType.simpleString() == "array<float>" for t in (vectors, queries))
    number = "float" if short else "double"  # scores are in double precision in any case
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable(vectors, number).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    vectors, queries = stored(few.drop("copy"), "vectors"), stored(usable(queries, number), "queries")
    forests = build_forests(vectors)
    columns = (
        f"width int, run long, query boolean, string int, vec_id long, embedding array<{number}>, strings array<int>, least double"
    )

    def compared(queries: DataFrame, own: bool) -> DataFrame:
        rows = vectors.mapInArrow(_vectors_placed(forests), columns).union(
            queries.mapInArrow(_queries_placed(forests, k + 1, own), columns)
        )
        return rows.repartition("width", "run").sortWithinPartitions("width", "run", "query", "string").mapInArrow(
            _compared(k), "query_id long, vec_id long, score double"
        )

    near = stored(_nearest(compared(queries.withColumn("least", F.lit(None).cast("double")), own=True), k), "near")
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = compared(queries.join(least, "vec_id", "left"), own=False)
    return _nearest(near.drop("rank").union(others), k)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every twentieth id."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
