"""Per-PI statement documents as HTML, one per payable PI.

A document is made and written in pieces of PIECE_ROWS rows, so the statement
of a PI with a large share of all lines never has to fit one row or task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.operators.reports import PREPAY_COLUMNS, STATEMENT_GROUP_COLUMNS, STATEMENT_MONEY
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sources.usage import ORDER, with_order

# Table rows of a statement that are joined into one piece of its document.
PIECE_ROWS = 1000


def html_escape(c: Column) -> Column:
    """Escape &, <, >, \" and ' for HTML text."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def doc_name(institution: Column, pi: Column, month: str) -> Column:
    """`{institution}_{pi}_{month}` with characters other than letters, digits,
    '.', '@', '-' and '_' replaced by '_'."""
    raw = F.concat_ws("_", F.coalesce(institution, F.lit("")), F.coalesce(pi, F.lit("")), F.lit(month))
    return F.regexp_replace(raw, r"[^\p{L}\p{Nd}.@_-]", "_")


def statement_pieces(
    statement_rows: DataFrame, facts: DataFrame, month: str, policy: BillingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """(pi, doc_name, piece, html): each payable PI's HTML document, in pieces from 0.

    The table holds the PI's statement rows in line order with the totals row
    last and bold; every cell is HTML-escaped, and the group columns are left
    out for a PI without a prepaid group.
    """
    from billforge.operators.classify import payable

    def cell(c: str) -> Column:
        text = F.col(c) if c in (*STATEMENT_MONEY, "su_hours") else html_escape(F.col(c))  # numbers have nothing to escape
        td = F.concat(F.lit("<td>"), text, F.lit("</td>"))
        return F.when(F.col("has_prepay"), td).otherwise(F.lit("")) if c in STATEMENT_GROUP_COLUMNS else td

    def head(c: str) -> Column:
        th = F.lit(f"<th>{S.HEADERS.get(c, c)}</th>")
        return F.when(F.col("has_prepay"), th).otherwise(F.lit("")) if c in STATEMENT_GROUP_COLUMNS else th

    is_total = F.col("invoice_month") == F.lit("Total")
    rows = statement_rows.select(
        "pi_key",
        "line",
        "has_prepay",
        F.concat(
            F.when(is_total, F.lit('<tr class="total">')).otherwise(F.lit("<tr>")),
            *[cell(c) for c in PREPAY_COLUMNS],
            F.lit("</tr>"),
        ).alias("tr"),
    )
    pieces = (
        rows.groupBy("pi_key", F.floor((F.col("line") - 1) / PIECE_ROWS).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("line", "tr"))).alias("_rows"))
        .select("pi_key", "piece", F.array_join(F.transform("_rows", lambda r: r["tr"]), "").alias("_body"))
    )
    whole = statement_rows.groupBy("pi_key").agg(
        F.bool_or("has_prepay").alias("has_prepay"), F.floor((F.max("line") - 1) / PIECE_ROWS).alias("_last")
    )
    first_inst = (
        with_order(facts.filter(payable(facts)))
        .groupBy("pi")
        .agg(F.min_by("institution", F.struct(*[F.col(c) for c in ORDER])).alias("_inst"))
    )
    d = pieces.join(whole, "pi_key").join(first_inst, F.col("pi_key") == F.col("pi"), "left")
    name = doc_name(F.col("_inst"), F.col("pi_key"), month)
    title = html_escape(F.concat(F.lit("Statement "), F.col("pi_key"), F.lit(" " + month)))
    header_row = F.concat(F.lit("<tr>"), *[head(c) for c in PREPAY_COLUMNS], F.lit("</tr>"))
    page_head = F.concat(
        F.lit('<!DOCTYPE html><html><head><meta charset="utf-8"><title>'),
        title,
        F.lit(
            "</title><style>table{border-collapse:collapse}td,th{border:1px solid #999;padding:2px 6px}"
            "tr.total td{font-weight:bold}</style></head><body><h1>"
        ),
        title,
        F.lit("</h1><table>"),
    )
    html = F.concat(
        F.when(F.col("piece") == 0, F.concat(page_head, header_row)).otherwise(F.lit("")),
        F.col("_body"),
        F.when(F.col("piece") == F.col("_last"), F.lit("</table></body></html>")).otherwise(F.lit("")),
    )
    return d.select(F.col("pi_key").alias("pi"), name.alias("doc_name"), "piece", html.alias("html"))


def whole_statements(pieces: DataFrame) -> DataFrame:
    """(pi, doc_name, html): the pieces of each document put together."""
    parts = F.array_sort(F.collect_list(F.struct("piece", "html")))
    return pieces.groupBy("pi", "doc_name").agg(F.array_join(F.transform(parts, lambda p: p["html"]), "").alias("html"))


def _written(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write the pieces of each document, which follow each other in order, as one file; the documents' names.

    A file gets its name once it is whole, so a task that runs again replaces
    what it wrote before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns, strict=True))
        for document, pieces in groupby(rows, key=itemgetter(0)):
            at, name = f"{root}/document={document}", None
            system.create_dir(at)
            draft = f"{at}/.{uuid.uuid4().hex}"
            with system.open_output_stream(draft, compression=None) as file:
                for _, piece, html in pieces:
                    name = name or f"part-{piece:08d}.txt"
                    file.write(html.encode() + b"\n")
            system.move(draft, f"{at}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([document])], ["document"])

    return write


def _reached(folder: str) -> bool:
    """Whether Arrow can open the folder's filesystem."""
    try:
        fs.FileSystem.from_uri(folder)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def write_statements(pieces: DataFrame, folder: str, policy: BillingPolicy = DEFAULT_POLICY) -> int:
    """Write each PI's document to `{folder}/document={doc_name}_{digest}/`; returns their number.

    PIs can share a document name, so a digest of the PI's own name keeps
    their files apart. `{folder}/_manifest`, written last, lists PI, document
    name and folder. A document is one file; a very long one continues in
    further files, in the order of their names. The pieces are kept (memory and
    disk), so they are rendered once. The write is spread over enough tasks
    that none creates many more than `policy.statements_per_task` files; left
    to itself, adaptive execution would merge a small result into one task that
    creates every file in turn.

    Tasks create the files through Arrow: Spark's own writer takes some 20 ms
    for each on a mounted disk, where it starts a process to set its mode, and
    then its driver moves them one by one. That writer is left for filesystems
    that Arrow cannot open.
    """
    document = F.concat("doc_name", F.lit("_"), F.substring(F.sha2("pi", 256), 1, 16))
    kept = pieces.withColumn("document", document).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = max(1, -(-kept.count() // policy.statements_per_task))
        dealt = kept.repartitionByRange(tasks, "document", "piece").sortWithinPartitions("document", "piece")
        direct = _reached(folder)
        files = (kept.limit(0) if direct else dealt).select("document", "html").write.mode("overwrite")
        files.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).partitionBy("document").text(folder)
        if direct:  # into the folder that was just made or emptied
            dealt.select("document", "piece", "html").mapInArrow(_written(folder), "document string").count()
        manifest = kept.where("piece = 0").select("pi", "doc_name", "document")
        manifest.write.mode("overwrite").parquet(f"{folder}/_manifest")
    finally:
        kept.unpersist()
    return pieces.sparkSession.read.parquet(f"{folder}/_manifest").count()
