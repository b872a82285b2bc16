"""Stretches of words that repeat with a period, found by suffix arrays of each text.

Where a run of period p ends, a square (p words, twice) starts whose next word
breaks the period. So the suffixes at its start and p words on have exactly p
words in common, and they part at a boundary of the suffix array with a common
prefix of p words. Each boundary splits an interval of the array in two. For
each suffix of the smaller part, the inverse array tells whether the suffix p
words before or after lies in the other part. Such a square is then moved to
the left for as long as it stays a square, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and its period this many times.
LEAST = 6
TIMES = 4
#: Words that any run of that size shares with itself a period on, at least.
SHARED = 4
#: Suffixes that are looked up at a time.
BLOCK = 1 << 20

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Suffixes in order, and the place of each there; None if no four words in a row occur twice."""
    n = len(words)
    rank, width = words.astype(np.int64), 1
    while True:
        key = rank * (n + 1)
        key[: n - width] += rank[width:] + 1  # a suffix that ends is before all that go on
        order = np.argsort(key, kind="stable")
        arranged = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(arranged[1:] != arranged[:-1])))
        width *= 2
        if rank[order[-1]] == n - 1:
            return (order, rank) if width > SHARED else None
        if width >= n:
            return order, rank


def _common_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """Words that each suffix in the array has in common with the one before it."""
    text, before = words.tolist(), np.concatenate(([-1], order[:-1]))[rank].tolist()
    n, common, length = len(text), [0] * len(text), 0
    for i, (j, place) in enumerate(zip(before, rank.tolist(), strict=True)):
        if j < 0:
            length = 0
            continue
        while i + length < n and j + length < n and text[i + length] == text[j + length]:
            length += 1
        common[place] = length
        length = max(0, length - 1)
    return common


def _splits(common: list[int]) -> np.ndarray:
    """Rows (first, boundary, end, depth): the suffixes first..boundary-1 and boundary..end-1 have `depth` words in common."""
    out, stack = [], [(0, 0)]  # boundaries whose interval is open, and their depth
    for k in range(1, len(common) + 1):
        depth = common[k] if k < len(common) else 0
        while stack[-1][1] > depth:
            at, deep = stack.pop()
            out.append((stack[-1][0], at, k, deep))
        if depth:
            stack.append((k, depth))
        else:
            stack = [(k, 0)]
    return np.array(out, np.int64).reshape(-1, 4)


def _squares(order: np.ndarray, rank: np.ndarray, splits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every square whose next word breaks the period."""
    n = len(order)
    first, boundary, end, depth = splits.T
    left = boundary - first <= end - boundary
    small = np.where(left, first, boundary)
    count = np.where(left, boundary - first, end - boundary)
    other = np.where(left, boundary, first)
    stop = np.where(left, end, boundary)
    total = np.concatenate(([0], np.cumsum(count)))
    a = 0
    while a < len(count):
        b = max(a + 1, int(np.searchsorted(total, total[a] + BLOCK, "right")) - 1)
        which = np.repeat(np.arange(a, b), count[a:b])
        here = order[small[which] + np.arange(len(which)) - (total[which] - total[a])]
        period = depth[which]
        for there, start in ((here + period, here), (here - period, here - period)):
            inside = (there >= 0) & (there < n)
            place = rank[np.where(inside, there, 0)]
            hit = inside & (place >= other[which]) & (place < stop[which])
            yield start[hit], period[hit]
        a = b


def _moved_left(words: np.ndarray, start: int, period: int) -> int:
    """The first place from which the words up to the square at `start` keep its period."""
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 4 * step
    return 0


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a row of word numbers (0 up to their count), in order.

    A run is a stretch with smallest period p, of LEAST words and TIMES * p or
    more, that no word beside it continues.
    """
    if len(words) < LEAST or (array := _suffix_array(words)) is None:
        return []
    order, rank = array
    squares = []
    for start, period in _squares(order, rank, _splits(_common_prefixes(words, order, rank))):
        # The square ends its run, so a run that is long enough goes on to its left.
        far = start - np.maximum(LEAST, TIMES * period) + 2 * period
        long = far >= 0
        start, period, far = start[long], period[long], far[long]
        likely = (words[start - 1] == words[start + period - 1]) & (words[far] == words[far + period])
        squares.append(np.stack((period[likely], start[likely]), 1))
    found: dict[int, list[tuple[int, int]]] = {}
    for period, start in np.unique(np.concatenate(squares), axis=0).tolist():
        ended = found.setdefault(start + 2 * period, [])
        if any(first <= start and period % shorter == 0 for first, shorter in ended):
            continue  # the same run, by a multiple of its period
        first = _moved_left(words, start, period)
        if start + 2 * period - first >= max(LEAST, TIMES * period):
            ended.append((first, period))
    return sorted((first, end - first, period) for end, runs in found.items() for first, period in runs)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        counts, found, collapsed = [], [], []
        for text in batch.column(1):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []  # at ASCII white space
            runs = find_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy())
            counts.append(len(words))
            found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            collapsed.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)), pa.array(collapsed, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and collapse each to its first period.

    Returns `doc_id`, `n_words`, `runs` (`start`, `length` and `period` in
    words, by start and period) and `collapsed`: the words that are left,
    joined by one space, after each run lost all but its first period. Words
    are stretches without ASCII white space. A null text has no words. There
    is a row for each row of `docs`; other columns are not read. A text is
    searched as a whole, in memory that grows with its words.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_searched, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one (the first, with the shortest period, of equals) and digests of runs and text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    )
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_best.start").alias("start"),
        (-F.col("_best.less")).alias("length"), F.col("_best.period").alias("period"),
        F.floor(-1000 * F.col("_best.less") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
