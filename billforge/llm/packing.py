"""Pack token sequences of a fixed size with whole documents.

Pieces are spread over partitions, each of which packs its own by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that
a partition needs. Where the bound is met, the packing is certified to be the
best; the other partitions exchange what lies in their unfilled sequences and
pack it again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm.storage import stored
from billforge.llm.tokens import text_tokenizer

CAPACITY = 1024
END_ID = 2
#: Pieces that one task packs together.
PARTITION_PIECES = 5_000
ROUNDS = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and cut those longer than `capacity`.

    Returns `doc_id`, `piece` (from 0), `start` (ids of the document before
    it), `length` and `ids` (little-endian unsigned 32-bit numbers). Every
    document ends with `end_id`; a null or empty text is that id alone. Only
    the first piece of a document can be shorter than `capacity`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_tokenizer(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc, k, a, b - a, ids[4 * a : 4 * b]))
                size += len(ids)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary").withColumn(
        "piece", F.col("piece").cast("int")
    )


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that integer sizes need, by dual feasible functions.

    Each function maps sizes so that what fits in one bin still sums up to at
    most one; the mapped total then bounds the number of bins from below.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    amount = np.concatenate(([0], np.cumsum(count * size)))
    number = np.concatenate(([0], np.cumsum(count)))
    low = np.arange(1, capacity // 2 + 1)  # below it sizes count nothing, above capacity - low a whole bin
    large = number[-1] - number[capacity - low + 1]
    middle = amount[capacity - low + 1] - amount[low]
    best = max(best, int((large + -(-middle // capacity)).max()))
    for k in range(1, 30):  # rounds (k + 1) * size / capacity down, unless it is whole
        scaled = (k + 1) * size
        mapped = np.where(scaled % capacity == 0, scaled * k, (scaled // capacity) * capacity * (k + 1))
        best = max(best, -(-int(count @ mapped) // (capacity * k * (k + 1))))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every size, and the free room of every bin.

    The longest go first, each to the bin with the least room that takes it;
    a bit mask of the rooms that exist finds it at once.
    """
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(free)
            free.append(room)
        bin_of[i], offset[i], free[at] = at, capacity - room, room - size
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bin_of, offset, np.array(free, np.int64)


def _packer(turn: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack_partition(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins, offset, free = best_fit_decreasing(sizes, capacity)
        place = (turn << 56) + (table["partition"][0].as_py() << 24)
        table = table.drop_columns(["partition", "sequence_id", "offset", "room", "gap", "bins"])
        added = {
            "sequence_id": place + bins, "offset": offset, "room": free[bins],
            "gap": np.full(len(sizes), len(free) - fewest_bins(sizes, capacity)),
            "bins": np.where(offset == 0, 1, 0),
        }
        for name, column in added.items():
            table = table.append_column(name, pa.array(column, pa.int64()))
        return table

    return pack_partition


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, so that few sequences hold them all.

    `pieces` has a long `length` from 1 to `capacity`; its other columns are
    kept. Offsets in a sequence run without gaps from 0. An exchange is only
    taken over if it saves sequences, and ends the search if it doesn't.
    """
    columns = pieces.columns
    added = ["sequence_id", "offset", "room", "gap", "bins"]
    todo = pieces.select("*", *(F.lit(0).cast("long").alias(n) for n in added))
    done: DataFrame | None = None
    count, before = pieces.count(), None
    for turn in range(rounds):
        parts = max(1, -(-count // partition_pieces))
        spread = F.pmod(F.xxhash64(*(c for c in columns if c != "ids"), F.lit(turn)), F.lit(parts))
        todo = todo.withColumn("partition", spread)
        packed = todo.groupBy("partition").applyInArrow(_packer(turn, capacity), todo.drop("partition").schema)
        packed = stored(packed, "packed")
        is_open = (F.col("gap") > 0) & (F.col("room") > 0)
        total, count, rest = packed.agg(
            F.sum("bins"), F.count_if(is_open), F.sum(F.when(is_open, F.col("bins")))
        ).first()
        if before is not None and total >= before:
            break  # the sequences of the turn before are as good
        done = packed if done is None else done.where(~is_open).union(packed)
        todo, before = packed.where(is_open), rest
        if not count:
            break
    return done.select(*columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece of every document, with a checksum in place of its ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = pack(stored(pieces, "pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the table `documents`, tokenized by byte_bpe_50k.json of the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
