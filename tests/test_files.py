"""CSV export files: reading by each file's header, typed loading, and publishing as messages."""

import json

import pytest
from pyspark.sql import functions as F

from dimforge.jobs import files
from dimforge.schema import EXPORT_NAMES
from dimforge.session import work_path
from dimforge.sources.csv_files import LAYOUTS_AT_ONCE, files_as_messages, read_export_files, typed_records, write_export_files


def lines(spark, files_text):
    rows = []
    for name, text in files_text.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line_text string")


def read(spark, files_text):
    folder = work_path(spark, "csv-test")
    layouts = write_export_files(lines(spark, files_text), folder)
    return read_export_files(spark, folder, layouts)


HEADER = ",".join(EXPORT_NAMES)
REORDERED = ",".join(["sale_total_price", "id"] + [n for n in EXPORT_NAMES if n not in ("sale_total_price", "id")])
FULL = ["7"] + ["x"] * 49


def test_header_binding_quotes_short_long_and_empty_files(spark):
    # Made-up export files: a byte-order mark, a reordered header, quoted commas,
    # quotes and a line break, a short record, a long record and a header-only file.
    a = "﻿" + HEADER + "\n" + ",".join(["1", '" Ann, ""A"""', "", '""'] + ["v"] * 46) + "\n" + "2,\"two\nlines\""
    b = REORDERED + "\n" + ",".join(["19.90", "5"] + ["w"] * 48 + ["surplus"])
    got = read(spark, {"a (1).csv": a, "b+c.csv": b, "empty.csv": HEADER}).orderBy("source_file", "row_no").collect()
    assert [(r["source_file"], r["row_no"]) for r in got] == [("a (1).csv", 1), ("a (1).csv", 2), ("b+c.csv", 1)]
    first, second, third = got
    assert first["id"] == "1" and first["customer_first_name"] == ' Ann, "A"'
    assert first["customer_last_name"] is None and first["customer_age"] == ""
    assert second["customer_first_name"] == "two\nlines" and second["customer_age"] is None and second["_fields"] == 2
    assert third["id"] == "5" and third["sale_total_price"] == "19.90"


def test_messages_omit_missing_fields_and_keep_empty_ones(spark):
    a = HEADER + "\n" + ",".join(["1", ""] + ["v"] * 48) + "\n" + "2,Bo" + "\n" + ",Cy"
    msgs = {r["msg_key"]: json.loads(r["msg_value"]) for r in files_as_messages(read(spark, {"f.csv": a})).collect()}
    assert set(msgs) == {"f.csv-1", "f.csv-2", "f.csv-3"}
    assert len(msgs["f.csv-1"]) == 51 and msgs["f.csv-1"]["customer_first_name"] == ""
    assert msgs["f.csv-2"] == {"id": "2", "customer_first_name": "Bo", "_file": "f.csv"}
    assert msgs["f.csv-3"] == {"id": "", "customer_first_name": "Cy", "_file": "f.csv"}


def test_short_record_with_a_long_quoted_field(spark):
    # Made up for the test: a text with very many quotes and line breaks, in a record that breaks off after it.
    long = 'He said ""no"", twice.\n' * 20_000
    (record,) = read(spark, {"f.csv": HEADER + f'\n1,"{long}"'}).collect()
    assert record["_fields"] == 2 and not record["_complete"]
    assert record["customer_first_name"] == long.replace('""', '"')


def test_many_headers_make_no_larger_plan(spark):
    orders = [EXPORT_NAMES[i:] + EXPORT_NAMES[:i] for i in range(LAYOUTS_AT_ONCE + 4)]
    got = read(spark, {f"{i:02}.csv": ",".join(names) + "\n" + ",".join(names) for i, names in enumerate(orders)})
    assert "Union" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = got.collect()
    assert len(rows) == len(orders) and all(r["row_no"] == 1 and all(r[c] == c for c in EXPORT_NAMES) for r in rows)


def test_records_are_not_moved_to_be_numbered(spark):
    got = read(spark, {"a.csv": HEADER + "\n1\n2", "b.csv": HEADER + "\n3"})
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert {(r["id"], r["row_no"]) for r in got.collect()} == {("1", 1), ("2", 2), ("3", 1)}


def test_typed_load_aborts_on_a_bad_value(spark):
    bad = HEADER + "\n" + ",".join(["x1"] + ["v"] * 49)
    with pytest.raises(Exception):
        typed_records(read(spark, {"bad.csv": bad})).collect()


def test_staged_files_load_matches_header_scan(spark, sf001):
    loaded = files.staged_files_load(spark, sf001)
    scanned = files.csv_header_scan(spark, sf001)
    assert loaded.count() == scanned.count()
    assert loaded.columns == files.STAGED_FILE_COLUMNS
    batches = loaded.groupBy("source_file").agg(F.min("load_batch_id").alias("b")).orderBy("source_file").collect()
    assert [r["b"] for r in batches] == list(range(1, len(batches) + 1))


def brute_force_records(spark, folder):
    """Parse the export files with Python's csv module: (file, record number) -> {column: text}."""
    import csv
    import io

    by_file = {}
    for r in spark.read.parquet(f"{folder}/export_lines.parquet").dropDuplicates(["file_name", "line_no"]).collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line_text"]))
    out = {}
    for name, rows in by_file.items():
        text = "\n".join(t for _, t in sorted(rows))
        records = list(csv.reader(io.StringIO(text, newline="")))
        header = [h.lstrip("﻿").strip() for h in records[0]]
        for n, rec in enumerate(records[1:], start=1):
            out[(name, n)] = {header[i]: rec[i] for i in range(min(len(rec), len(header)))}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_scan_matches_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = brute_force_records(spark, folder)
    got = {(r["source_file"], r["row_no"]): r for r in files.csv_header_scan(spark, folder).collect()}
    assert set(got) == set(want)
    for key, fields in want.items():
        row = got[key]
        for name in EXPORT_NAMES:
            expected = fields.get(name)
            assert row[name] == (expected if expected != "" else None), (key, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_files_to_messages_match_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = brute_force_records(spark, folder)
    got = files.files_to_messages(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        fields = dict(want[(r["source_file"], r["row_no"])])
        fields["_file"] = r["source_file"]
        assert json.loads(r["msg_value"]) == fields
        assert r["msg_key"] == f"{r['source_file']}-{r['row_no']}"
