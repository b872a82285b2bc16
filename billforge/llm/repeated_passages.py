"""Remove passages that repeat earlier text, byte by byte, across all documents.

A suffix array of the whole corpus would not fit any machine. Two equal
strings of 100 bytes agree on which 32 bytes inside them have the lowest hash,
so all comparisons can be made among places with the same such anchor:

1. Each task finds the repeats inside windows of its own texts and drops them,
   which leaves few copies of a passage however common it is.
2. Places with the same anchor and the same bytes around it are copies; all
   but the first are repeats.
3. Places with the same anchor and other bytes around it are where copies
   begin and end. Their bytes are put together, and an enhanced suffix array
   gives the maximal repeats among them. A passage in very many documents has
   more such places than one array should take; their strings are compared by
   hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billforge.llm import textbatch
from billforge.llm.storage import stored
from billforge.llm.suffix_array import maximal_repeats

LENGTH = 100
ANCHOR = 32
#: Bytes of anchors' surroundings that one suffix array takes.
ARRAY_BYTES = 1 << 20

#: Bytes that a task looks through at a time, which takes about a hundred times that in memory.
WINDOW = 1 << 18

_PLACE = "doc_id long, first int, count int"


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edge[::2], edge[1::2]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` values in a row."""
    step, out = 1, values
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    return np.minimum(out[: len(out) - (width - step)], out[width - step :]) if width > step else out


def _by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    return batch if (ids[1:] >= ids[:-1]).all() else batch.take(pc.sort_indices(batch.column(0)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, first bytes, bytes and offsets of texts or parts of long ones, about WINDOW bytes at a time.

    Parts of a text overlap, so that every string of LENGTH bytes starts in exactly one.
    """
    for ids, data, offsets in textbatch.texts(map(_by_id, batches)):
        places = [(k, a) for k in range(len(ids)) for a in range(int(offsets[k]), max(int(offsets[k]) + 1, int(offsets[k + 1]) - LENGTH + 1), WINDOW)]
        sizes = np.array([min(a + WINDOW + LENGTH - 1, int(offsets[k + 1])) - a for k, a in places])
        group = np.cumsum(sizes) // WINDOW
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for first, last in pairwise(edges):
            whose, start = np.array(places[first:last], np.int64).T
            size = sizes[first:last]
            parts = [data[a : a + n] for a, n in zip(start, size, strict=True)]
            yield ids[whose].astype(np.int64), start - offsets[whose], np.concatenate(parts), np.concatenate(([0], np.cumsum(size)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings to compare, by anchor, and strings that repeat one of the same window."""
    names = ["anchor", "around", "doc_id", "first", "count", "repeat"]
    for ids, begin, data, offsets in _windows(batches):
        n = len(data) - LENGTH + 1
        if n < 1:
            continue
        origin = offsets[:-1] - begin  # where the text of each part would start
        length = np.diff(offsets)
        owner = np.repeat(np.arange(len(ids)), length)[:n]
        start = np.flatnonzero(np.arange(n) + LENGTH <= offsets[owner + 1])
        if not len(start):
            continue
        prefix = textbatch.prefix_hash(data)
        whole = textbatch.span_hash(prefix, start, start + LENGTH)
        order = np.argsort(whole, kind="stable")
        ranked = whole[order]
        head = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        first = start[order[np.flatnonzero(head)[np.cumsum(head) - 1]]]
        here = start[order]
        later = (ids[owner[first]] != ids[owner[here]]) | (first - origin[owner[first]] != here - origin[owner[here]])
        repeat = np.zeros(n, bool)
        repeat[here[~head & later]] = True
        del whole, order, ranked, head, first, here, later
        text_end = np.zeros(n + 1, bool)
        text_end[offsets[offsets <= n]] = True

        at = np.arange(len(data) - ANCHOR + 1)
        gram = textbatch.span_hash(prefix, at, at + ANCHOR)
        lowest = _lowest((gram >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        fresh = start[~repeat[start]]
        if len(fresh):
            turn = np.flatnonzero(np.concatenate(([True], anchor[fresh][1:] != anchor[fresh][:-1])))
            a, b = fresh[turn], fresh[np.concatenate((turn[1:], [len(fresh)])) - 1]
            place = anchor[a]
            around = textbatch.mix(textbatch.span_hash(prefix, a, b + LENGTH) + (place - a).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(gram[place].view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[owner[a]]),
                    pa.array((a - origin[owner[a]]).astype(np.int32)), pa.array((b - a + 1).astype(np.int32)),
                    pa.array(np.zeros(len(a), bool)),
                ],
                names,
            )
        a, b = _runs(repeat)
        if len(a):
            cut = np.flatnonzero(text_end)
            a, b = np.union1d(a, cut[repeat[np.minimum(cut, n - 1)] & (cut < n)]), np.union1d(b, cut[(cut > 0) & repeat[np.maximum(cut, 1) - 1]])
            spread = textbatch.mix(ids[owner[a]].astype(np.uint64) + textbatch.mix(a)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(spread), pa.array(spread), pa.array(ids[owner[a]]),
                    pa.array((a - origin[owner[a]]).astype(np.int32)), pa.array((b - a).astype(np.int32)),
                    pa.array(np.ones(len(a), bool)),
                ],
                names,
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the strings that start at each listed place."""
    names = ["anchor", "crowded", "doc_id", "first", "bytes"]
    types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = text.as_buffer()
            for p in places.as_py():
                part = data[p["first"] : p["first"] + p["count"] + LENGTH - 1]
                rows.append((p["anchor"], p["crowded"], doc.as_py(), p["first"], part.to_pybytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every string in the bytes around anchors."""
    for batch in batches:
        doc, first = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        parts = pa.RecordBatch.from_arrays([pa.array(np.arange(len(doc))), batch.column(2)], ["row", "bytes"])
        for row, data, offsets in textbatch.texts(iter([parts])):
            owner = np.repeat(np.arange(len(row)), np.diff(offsets))
            start = np.flatnonzero(np.arange(len(data)) + LENGTH <= offsets[owner + 1])
            whole = textbatch.span_hash(textbatch.prefix_hash(data), start, start + LENGTH)
            whose = owner[start]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(whole.view(np.int64)), pa.array(doc[row[whose]]),
                    pa.array((first[row[whose]] + start - offsets[whose]).astype(np.int32)),
                ],
                ["string", "doc_id", "first"],
            )


def _hashed_repeats(parts: DataFrame) -> DataFrame:
    """Places whose string also starts at an earlier place, without bringing equal strings together."""
    strings = parts.select("doc_id", "first", "bytes").mapInArrow(_strings, "string long, doc_id long, first int")
    place = F.struct("doc_id", "first")
    leads = strings.groupBy("string").agg(F.min(place).alias("lead"), F.count("*").alias("n")).where("n > 1")
    return strings.join(leads, "string").where(place > F.col("lead")).select("doc_id", "first", F.lit(1).alias("count"))


def _array_repeats(doc: np.ndarray, first: np.ndarray, parts: pa.Array) -> pa.RecordBatch:
    """Places in the parts whose string also starts at an earlier place of them."""
    parts = parts.cast(pa.large_binary())
    _, offsets, data = parts.buffers()
    at = np.frombuffer(offsets, np.int64)[parts.offset : parts.offset + len(parts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    owner = np.repeat(np.arange(len(parts)), np.diff(at))
    repeat = np.zeros(len(data), bool)
    for length, places in maximal_repeats(data, at[owner + 1], LENGTH):
        whose = owner[places]
        start = first[whose] + places - at[whose]
        lead = np.lexsort((start, doc[whose]))[0]
        for p in places[(doc[whose] != doc[whose[lead]]) | (start != start[lead])]:
            repeat[p : p + length - LENGTH + 1] = True
    a, b = _runs(repeat)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc[owner[a]], pa.int64()), pa.array(first[owner[a]] + a - at[owner[a]], pa.int32()),
            pa.array(b - a, pa.int32()),
        ],
        ["doc_id", "first", "count"],
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run suffix arrays over rows sorted by anchor; the rows of an anchor stay together."""
    kept: list[pa.Table] = []
    size = 0

    def done(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        return _array_repeats(table["doc_id"].to_numpy(), table["first"].to_numpy(), table["bytes"].combine_chunks())

    for batch in batches:
        kept.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size > ARRAY_BYTES:
            table = pa.concat_tables(kept)
            anchor = table["anchor"].to_numpy()
            edges = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if not len(edges):
                continue
            reach = np.cumsum(pc.binary_length(table["bytes"]).to_numpy())
            begin = 0
            while begin < edges[-1]:  # as many anchors at a time as fit, one at least
                upto = np.searchsorted(reach, (reach[begin - 1] if begin else 0) + ARRAY_BYTES)
                later = edges[edges > begin]
                end = later[max(0, np.searchsorted(later, upto, "right") - 1)]
                yield done(table.slice(begin, end - begin))
                begin = end
            kept = [table.slice(begin)]
            size = kept[0].nbytes
    if kept:
        yield done(pa.concat_tables(kept))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Places of all strings of 100 bytes that also start earlier in the corpus.

    Returns `doc_id`, `first` (byte of the text) and `count` (places in a row).
    Earlier means in a document with a smaller id, or before in the same one.
    """
    rows = docs.mapInArrow(_anchors, "anchor long, around long, doc_id long, first int, count int, repeat boolean")
    same, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    place = F.struct("doc_id", "first")
    copy = F.col("repeat") | (place > F.min(place).over(alike))
    found = rows.select(
        "*", copy.alias("copy"), (F.min("around").over(same) != F.max("around").over(same)).alias("mixed"),
        (F.sum(F.col("count") + LENGTH - 1).over(same) > ARRAY_BYTES).alias("crowded"),
    )
    found = stored(found.where("copy OR mixed").select("anchor", "doc_id", "first", "count", "copy", "crowded"), "places")
    edges = (
        found.where("NOT copy").groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "crowded", "first", "count")).alias("places"))
    )
    bytes_of = stored(
        docs.join(edges, "doc_id").select("doc_id", "text", "places")
        .mapInArrow(_surroundings, "anchor long, crowded boolean, doc_id long, first int, bytes binary"),
        "surroundings",
    )
    few = bytes_of.where("NOT crowded").drop("crowded")
    compared = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, _PLACE)
    hashed = _hashed_repeats(bytes_of.where("crowded"))
    return found.where("copy").select("doc_id", "first", "count").union(compared).union(hashed)


def _remaining(text: pa.Scalar, places: pa.Scalar) -> tuple[int, list[tuple[int, int]], bytes]:
    """Length of a text, the runs of bytes that its repeated strings cover, and the other bytes."""
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    spans: list[tuple[int, int]] = []
    if places.is_valid:
        firsts, counts = places.values.field(0).to_numpy(), places.values.field(1).to_numpy()
        order = np.argsort(firsts, kind="stable")
        for a, b in zip(firsts[order].tolist(), (firsts + counts + LENGTH - 1)[order].tolist(), strict=True):
            if spans and a <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], b))
            else:
                spans.append((a, b))
    edges = [0, *(x for span in spans for x in span), len(data)]
    return len(data), spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [_remaining(*x) for x in zip(batch.column(1), batch.column(2), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([n - len(kept) for n, _, kept in found], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found], pa.list_(span)),
                pa.array([kept for _, _, kept in found], pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def _listed_places(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    return repeated_strings(texts).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("places"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take every string of 100 bytes that repeats earlier text out of the documents.

    Returns `doc_id`, `n_bytes`, `n_removed`, `spans` (start and end of each run
    of removed bytes) and `kept`, the bytes that are left. Matches are judged
    on the texts as they came and never span two documents. A null text is
    empty; rows without an id are left out. Rows that repeat an id and a text
    do not count as copies of each other. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    return docs.join(_listed_places(docs), "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        _cleaned,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )


def strip_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with their `text` less the repeated passages, and `n_chars` to match.

    A character that loses some of its bytes goes as a whole.
    """
    columns = docs.columns
    at, length = columns.index("text"), columns.index("n_chars") if "n_chars" in columns else None

    def stripped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(len(columns))
            texts = [
                _remaining(text, p)[2].decode(errors="ignore") if p.is_valid else text.as_py()
                for text, p in zip(batch.column(at), places, strict=True)
            ]
            arrays = batch.columns[: len(columns)]
            arrays[at] = pa.array(texts, pa.string())
            if length is not None:
                sizes = [len(text or "") if p.is_valid else n for text, p, n in zip(texts, places, arrays[length].to_pylist(), strict=True)]
                arrays[length] = pa.array(sizes, arrays[length].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    own = "_" + max(columns, key=len)  # longer than any column's name, so it is none of them
    places = _listed_places(docs).toDF("doc_id", own)
    joined = docs.join(places, "doc_id", "left").select(*columns, own)
    return joined.mapInArrow(stripped, docs.schema)


def passage_digest(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated passages take from each row of `documents`, with a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
