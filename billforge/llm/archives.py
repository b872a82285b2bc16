"""Web pages as WARC archives: a deterministic, sharded writer and its reader.

Pages are sorted by id and cut into ranges of equal size; the task of a range
writes its files one after another and starts a new one when the compressed
size of the last is enough. A file gets its final name only when it is complete,
and counts only once the manifest, which is written last, lists it. The same
pages give the same bytes, so a repeated task can't leave another version.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm.ordered import running_totals
from billforge.llm.storage import shared_folder, stored

#: A range has about as many bytes of pages, more if there were more than MOST_RANGES.
RANGE_BYTES = 32 << 20
MOST_RANGES = 20_000
#: A file ends with the record that brings it to as many compressed bytes, or with its range.
FILE_BYTES = 4 << 20
#: Pages of fewer bytes are stored whole even if an equal one is.
REVISIT_BYTES = 0
DATE = "2025-01-01T00:00:00Z"

_MANIFEST = "file string, records long, bytes long, sha256 string, first_id long, last_id long"


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _page_record(page: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that refers to the page that has it."""
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
    ]
    if url is not None:
        safe = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
        fields.append(("WARC-Target-URI", safe))
    if first is not None:
        fields += [
            ("WARC-Refers-To", f"<urn:page:{first}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(fields, http.encode() + (payload if first is None else b""))


class _Archive:
    """One file under a temporary name until `close`."""

    def __init__(self, folder: str, name: str, date: str):
        self.system, root = fs.FileSystem.from_uri(folder)
        self.name, self.path = name, f"{root}/{name}"
        self.temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
        self.file = self.system.open_output_stream(self.temporary, compression=None)
        self.size = self.records = 0
        self.digest = hashlib.sha256()
        self.first_id = self.last_id = None
        about = f"format: WARC File Format 1.1\r\nfilename: {name}\r\n".encode()
        self._write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{name}>"), ("WARC-Date", date), ("Content-Type", "application/warc-fields")], about))

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.digest.update(data)
        self.size += len(data)

    def add(self, page: int, record: bytes) -> None:
        self._write(record)
        self.records += 1
        self.first_id = page if self.first_id is None else self.first_id
        self.last_id = page

    def close(self) -> pa.RecordBatch:
        self.file.close()
        if self.system.get_file_info(self.path).type == fs.FileType.NotFound:
            self.system.move(self.temporary, self.path)
        else:  # an earlier attempt of this task got as far, with the same bytes
            self.system.delete_file(self.temporary)
        names = ["file", "records", "bytes", "sha256", "first_id", "last_id"]
        row = (self.name, self.records, self.size, self.digest.hexdigest(), self.first_id, self.last_id)
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)


def _written(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, part, number = None, None, 0
        refers: tuple[int, int] | None = None
        for batch in batches:
            for span, page, first, url, html in zip(*batch.columns, strict=True):
                span, page = span.as_py(), page.as_py()
                if first.is_valid:  # comes right before the page that it is about
                    refers = page, first.as_py()
                    continue
                if archive is not None and (span != part or archive.size >= file_bytes):
                    yield archive.close()
                    archive = None
                if archive is None:
                    part, number = span, number + 1 if span == part else 0
                    archive = _Archive(folder, f"pages-{part:05d}-{number:05d}.warc.gz", date)
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                archive.add(page, _page_record(page, url.as_py(), payload, refers[1] if refers and refers[0] == page else None, date))
        if archive is not None:
            yield archive.close()

    return write


def _first_ids(sizes: DataFrame, range_bytes: int) -> list[int]:
    """The first id of each range but the first: at most MOST_RANGES, whatever the number of pages."""
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    each = max(range_bytes, -(-total // MOST_RANGES))
    if total <= each:
        return []
    ids = running_totals(sizes.groupBy("page_id").agg(F.sum("size").alias("size")), [], [F.col("page_id")], {"before": F.col("size")})
    ranges = ids.groupBy(F.expr(f"before div {each}").alias("part")).agg(F.min("page_id").alias("first_id"))
    return sorted(r.first_id for r in ranges.where("part > 0").collect())


def _range_of(page_id: Column, first_ids: list[int]) -> Column:
    """Number of the range that has an id, by binary search."""
    if not first_ids:
        return F.lit(0)
    firsts = F.split(F.lit(",".join(map(str, first_ids))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(first_ids).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts, at + step - 1) <= page_id, at + step).otherwise(at))


def write_archives(
    pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES,
    revisit_bytes: int = REVISIT_BYTES, date: str = DATE,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to a new folder that all machines reach.

    Of pages with equal bytes, `revisit_bytes` at least, the one with the
    smallest id is stored whole and the others refer to it. A null page is
    empty, a null url is left out, and rows without an id are not written.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    ).where("page_id IS NOT NULL")
    html = F.coalesce("html", F.lit(""))
    sums = stored(pages.select("page_id", F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest")), "digests")
    first = sums.where(F.col("size") >= revisit_bytes).groupBy("size", "digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    revisits = sums.join(first.where("n > 1"), ["size", "digest"]).where("page_id > first").select("page_id", "first").distinct()
    first_ids = _first_ids(sums, range_bytes)
    empty = F.lit(None).cast("string")
    rows = pages.select("page_id", F.lit(None).cast("long").alias("first"), "url", "html").union(
        revisits.select("page_id", "first", empty, empty)
    )
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    (
        rows.select(_range_of(F.col("page_id"), first_ids).alias("part"), "*").repartitionById(len(first_ids) + 1, F.col("part"))
        .sortWithinPartitions("part", "page_id", F.col("first").desc_nulls_last())
        .mapInArrow(_written(folder, file_bytes, date), _MANIFEST).write.parquet(f"{folder}/manifest")
    )


def _members(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of each compressed member of a file."""
    data = file.read(1 << 18)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := file.read(1 << 18)):
                raise ValueError("an archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)
        data = data or file.read(1 << 18)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records of the files that the manifest of a folder lists.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`,
    `payload_digest` and `payload`, which is null for revisits. A payload that
    does not match its label is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        system, root = fs.FileSystem.from_uri(folder)
        page_of = lambda value: int(value.strip("<>").rpartition(":")[2]) if value else None
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows: list[tuple] = []
            size = 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as file:
                for content in _members(file):
                    head, _, block = content.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    if fields["WARC-Type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    length, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if whole and (length, digest) != (len(payload), payload_digest(payload)):
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                    rows.append((
                        page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                        page_of(fields.get("WARC-Refers-To")), length, digest, payload if whole and with_payload else None,
                    ))
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the table `pages` in the shared folder and list the records read back."""
    folder = shared_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
