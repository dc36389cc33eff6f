"""The feed in all its shapes: part files, odd JSON, unreadable state, repeated runs; and CSV headers."""

import os
import tempfile

import pytest

from dimforge.jobs import feed, files, marts
from dimforge.operators.numbering import dense_ids, dense_ids_per_group
from dimforge.plans import per_row
from dimforge.sources.csv_files import header_columns
from dimforge.sources.messages import decode_messages


def decoded(spark, text):
    return decode_messages(spark.createDataFrame([(text,)], "msg_value string")).first()


# Made-up messages.
@pytest.mark.parametrize(
    "text", ['{"id":"5"} junk', '{"id":"5"}{"id":"6"}', '{"id":"5"},{"id":"6"}', "{'id':'5'}", '{"id":5} junk', '{"id":"5",}', ""]
)
def test_malformed_json_stops_the_job(spark, text):
    with pytest.raises(Exception):
        decoded(spark, text)


def test_well_formed_json(spark):
    assert decoded(spark, '{"id":"5","id":"6"}')["id"] == 6
    assert decoded(spark, '{"id":"5","id":"6","store_name":"a: b"}')["id"] == 6
    assert decoded(spark, '{"id":"7","store_name":{"x":1}}')["id"] == 7
    quoted = '\\"x' * 100_000
    assert decoded(spark, f'{{"product_description":"{quoted}"}}')["product_description"] == '"x' * 100_000


def test_headers_are_read_as_csv():
    assert header_columns('"id", "store_name",pet_category') == ["id", "store_name", "pet_category"]
    with pytest.raises(ValueError):
        header_columns("a,b,c")


def test_aborted_load_registers_nothing(spark):
    target = tempfile.mkdtemp(prefix="dimforge-load-")
    records = files.read_export_files(spark, target, [])
    bad = spark.createDataFrame([{"id": "not a number", "source_file": "f", "row_no": 1}], records.schema)
    with pytest.raises(Exception):
        files.load_files(spark, bad, target)
    assert not os.path.exists(f"{target}/load_batches")


def test_second_upsert_adds_nothing_and_marts_are_replaced(spark, sf0001):
    target = tempfile.mkdtemp(prefix="dimforge-target-")
    first = feed.store_member_upsert(spark, sf0001, f"{target}/stores").count()
    assert first > spark.read.parquet(f"{sf0001}/store_members.parquet").count()
    assert feed.store_member_upsert(spark, sf0001, f"{target}/stores").count() == first
    months = [marts.rpt_sales_time(spark, sf0001, f"{target}/months").count() for _ in range(2)]
    assert months[0] == months[1] > 0


@pytest.mark.parametrize("size", ["128m", "64MB"])
def test_numbering_with_any_partition_size_setting(spark, size):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    assert dense_ids(spark.range(5), ["id"], "n").count() == 5
    spark.conf.set(key, before)


def test_null_groups_are_numbered_too(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("a", 4)], "g string, v int")
    got = {(r["g"], r["v"]): r["n"] for r in dense_ids_per_group(rows, "g", ["v"], "n", {"a": 10}).collect()}
    assert got == {("a", 1): 10, ("a", 4): 11, (None, 2): 1, (None, 3): 2}


def test_row_members_read_only_their_columns(spark, sf0001):
    numbered = per_row.with_row_uid(spark.read.parquet(f"{sf0001}/sale_records.parquet"), ["pet_category"])
    assert set(numbered.columns) == {"source_file", "loaded_at", "id", "pet_category", "source_row_uid"}
