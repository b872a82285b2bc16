"""Exported files: records of a large JSON array, NULL texts, missing columns."""

import json

import pytest

from billforge import schema as S
from billforge.sources.exports import NULL_TEXTS, read_alias_lines, read_headed_csv, read_registry_export, write_headed_csv
from billforge.sources.usage import MissingColumnsError


@pytest.mark.parametrize("indent", [None, 1])
def test_registry_records_are_found_wherever_the_file_is_cut(spark, tmp_path, indent):
    odd = ['a "quoted" {brace}', "},{", "]}", "back\\slash\\", "[{\n", "é{", ""]  # made up to look like structure
    records = [
        {"id": i, "project": {"pi": odd[i % 7], "title": odd[(i + 3) % 7]}, "attributes": {odd[i % 7]: odd[(i + 1) % 7], "n": str(i)}}
        | ({"resource": {"name": odd[(i + 2) % 7]}} if i % 3 else {})
        for i in range(300)
    ]
    path = tmp_path / "registry.json"
    path.write_text(json.dumps(records, indent=indent, ensure_ascii=False))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        rows = read_registry_export(spark, str(path)).orderBy("export_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.export_pos for r in rows] == list(range(300))
    for r, want in zip(rows, records, strict=True):
        assert (r.record_id, r.project.asDict(), r.attributes) == (want["id"], want["project"], want["attributes"])
        assert (r.resource and r.resource.asDict()) == want.get("resource")
    path.write_text("[]")
    assert read_registry_export(spark, str(path)).count() == 0


def test_alias_lines_stay_as_they_are(spark, tmp_path):
    (tmp_path / "aliases.csv").write_bytes("é@a,b \r\n\nx,y,".encode())
    assert [tuple(r) for r in read_alias_lines(spark, f"{tmp_path}/aliases.csv").orderBy("line_no").collect()] == [
        (1, "é@a,b \r"), (2, ""), (3, "x,y,"),
    ]


def test_null_texts_count_quoted_or_not(spark, tmp_path):
    fields = [*NULL_TEXTS, *(f'"{t}"' for t in NULL_TEXTS), " NA", "Nan", "na"]
    text = "managed,group_name,contact_email\n" + "".join(f'x,{f},"a, ""b"""\n' for f in fields)
    (tmp_path / "contacts.csv").write_text(text)
    rows = read_headed_csv(spark, f"{tmp_path}/contacts.csv", S.PREPAY_CONTACTS_SCHEMA).orderBy("line_no").collect()
    assert [r.group_name for r in rows] == [None] * (2 * len(NULL_TEXTS)) + [" NA", "Nan", "na"]
    assert [r.line_no for r in rows] == list(range(2, len(fields) + 2)) and rows[0].contact_email == 'a, "b"'
    with pytest.raises(MissingColumnsError, match="month, debit"):
        read_headed_csv(spark, f"{tmp_path}/contacts.csv", S.PREPAY_DEBITS_SCHEMA)


def test_a_written_ledger_reads_back_and_stays(spark, tmp_path):
    rows = [(3, "2025-06", 'g "1", x', "1.50"), (1, "2025-6", " é ", None)]
    ledger = spark.createDataFrame(rows, "line_no long, month string, group_name string, debit string")
    ledger = ledger.withColumn("debit", ledger.debit.cast("decimal(21,2)"))
    path = write_headed_csv(ledger, f"{tmp_path}/debits.csv")
    back = read_headed_csv(spark, path, S.PREPAY_DEBITS_SCHEMA)
    assert {(r.month, r.group_name, r.debit) for r in back.collect()} == {(r.month, r.group_name, r.debit) for r in ledger.collect()}
    with pytest.raises(Exception, match="already exists"):
        write_headed_csv(ledger, path)
