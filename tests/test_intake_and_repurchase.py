"""Uploads with broken records, lost feed values and predicted purchases, on made-up rows."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from test_files import HEADER, REORDERED, read

from dimforge.plans.repurchase import buy_probabilities
from dimforge.schema import EXPORT_NAMES, NUMERIC_COLUMNS
from dimforge.sources.intake import UploadIntake
from dimforge.sources.messages import decode_messages, lost_values


def record(names=EXPORT_NAMES, **cells):
    values = {n: "" if n in NUMERIC_COLUMNS else " x " for n in EXPORT_NAMES} | cells
    return ",".join(values[n] for n in names)


def uploaded(spark):
    # Made-up export files: good records, one problem of each kind, and two problems in one record.
    a = [HEADER, record(id="1", product_price=" 4.555 "), record(id="1.0"), record(sale_date="1" * 51), "7,short", record() + ",surplus"]
    a.append(record(id="99999999999999999999", product_price="n/a", product_description="d" * 900))
    b = [REORDERED, record(["sale_total_price", "id", *[n for n in EXPORT_NAMES if n not in ("sale_total_price", "id")]], id="+5", sale_total_price="1e2")]
    return read(spark, {"a.csv": "\n".join(a), "b.csv": "\n".join(b), "broken.csv": HEADER + "\n" + record(id="?")})


PROBLEMS = {
    ("a.csv", 2, "id", "type"), ("a.csv", 3, "sale_date", "length"), ("a.csv", 4, None, "field_count"), ("a.csv", 5, None, "field_count"),
    ("a.csv", 6, "id", "type"), ("a.csv", 6, "product_price", "type"), ("broken.csv", 1, "id", "type"),
}


def test_every_record_is_staged_or_set_aside(spark):
    intake = UploadIntake(spark, tempfile.mkdtemp(prefix="dimforge-intake-"))
    intake.take_in(uploaded(spark), "2024-05")
    found = intake.read("quarantine").select("source_file", "row_no", F.inline("problems")).collect()
    assert len(found) == len(PROBLEMS) and {tuple(r) for r in found} == PROBLEMS
    staged = {(r["source_file"], r["row_no"]): r for r in intake.read("staged").collect()}
    assert set(staged) == {("a.csv", 1), ("b.csv", 1)}
    assert str(staged["a.csv", 1]["product_price"]) == "4.56" and staged["a.csv", 1]["store_name"] == " x "
    assert staged["b.csv", 1]["id"] == 5 and staged["b.csv", 1]["sale_total_price"] == 100 and staged["b.csv", 1]["sale_quantity"] is None
    assert [(r["batch_id"], r["source_file"]) for r in intake.read("load_batches").orderBy("batch_id").collect()] == [(1, "a.csv"), (2, "b.csv")]


def test_a_short_record_with_a_long_text_is_set_aside(spark):
    # Made up for the test: a record that breaks off after a text with very many quotes.
    records = read(spark, {"a.csv": HEADER + '\n7,"' + '""no"" ' * 40_000 + '"\n' + record(id="8")})
    intake = UploadIntake(spark, tempfile.mkdtemp(prefix="dimforge-intake-"))
    intake.take_in(records, "long")
    found = intake.read("quarantine").select("row_no", F.inline("problems")).collect()
    assert [tuple(r) for r in found] == [(1, None, "field_count")]
    assert [r["id"] for r in intake.read("staged").collect()] == [8]


@pytest.mark.parametrize("table", ["staged", "quarantine", "load_batches", "uploads"])
def test_an_upload_that_failed_is_taken_in_once(spark, table):
    class Failing(UploadIntake):
        def _write(self, rows, name, upload):
            if name == table:
                raise RuntimeError("injected failure")
            super()._write(rows, name, upload)

    root, records = tempfile.mkdtemp(prefix="dimforge-intake-"), uploaded(spark)
    intake = UploadIntake(spark, root)
    intake.take_in(records, "1")
    with pytest.raises(RuntimeError, match="injected"):
        Failing(spark, root).take_in(records, "02")
    assert intake.read("staged").count() == 2 and not intake.complete("02")
    for _ in range(2):
        intake.take_in(records, "02")
    assert {(r["upload"], r["count"]) for r in intake.read("staged").groupBy("upload").count().collect()} == {("1", 2), ("02", 2)}
    assert sorted(r["batch_id"] for r in intake.read("load_batches").collect()) == [1, 2, 3, 4]


def test_lost_values_are_those_that_decode_to_null(spark):
    # Made-up messages.
    sent = [
        {"id": " 1.0 ", "product_price": "4.555", "store_name": " ", "_file": " f.csv "},
        {"id": 5, "store_name": {"a": "b"}, "sale_quantity": None, "other": 3, "_file": "f.csv"},
        {"sale_quantity": "3000000000", "sale_total_price": "", "store_city": []},
        {},
    ]
    messages = spark.createDataFrame([(i, json.dumps(m)) for i, m in enumerate(sent)], "msg_offset bigint, msg_value string")
    got = {tuple(r) for r in lost_values(messages, keep=["msg_offset"]).collect()}
    assert got == {
        (0, "f.csv", "id", " 1.0 "), (1, "f.csv", "id", None), (1, "f.csv", "store_name", None),
        (2, None, "sale_quantity", "3000000000"), (2, None, "store_city", None),
    }
    decoded = {r["msg_offset"]: r for r in decode_messages(messages, keep=["msg_offset"]).collect()}
    assert all(decoded[offset][column] is None for offset, _, column, _ in got)
    with pytest.raises(Exception):
        lost_values(spark.createDataFrame([('{"id": "1"',)], "msg_value string")).collect()


def made_up_sales(spark):
    """Customers 0 to 199 buy about every 20 days, 200 to 399 about every 400, until the end of June 2024."""
    rng, first, day = random.Random(3), dt.date(2021, 1, 1), dt.date(2024, 7, 1)
    rows = [(None, "1/1/2022"), (5, "2/30/2022"), (5, None)]
    for customer in range(400):
        at = first + dt.timedelta(rng.randint(0, 300))
        while at < day:
            rows.append((customer, f"{at.month}/{at.day}/{at.year}"))
            at += dt.timedelta(rng.randint(1, 40 if customer < 200 else 800))
    return spark.createDataFrame(rows, "sale_customer_id bigint, sale_date string")


def test_frequent_buyers_are_likelier_to_buy_again(spark):
    found = {r[0]: r[1] for r in buy_probabilities(made_up_sales(spark), "2024-07-01").collect()}
    assert set(found) == set(range(400)) and all(0 <= p <= 1 for p in found.values())
    assert min(found[c] for c in range(200)) > 0.8 and sum(found[c] for c in range(200, 400)) / 200 < 0.6


def test_sales_after_the_day_change_no_prediction(spark):
    sales = made_up_sales(spark)
    later = sales.unionByName(spark.createDataFrame([(c, "7/1/2024") for c in range(300, 500)], sales.schema))
    before, after = ({r[0]: round(r[1], 9) for r in buy_probabilities(s, "2024-07-01").collect()} for s in (sales, later))
    assert before == after


@pytest.mark.parametrize("dates,want", [([], {}), (["6/1/2024"], {0: 0.5})])
def test_without_earlier_customers_there_is_nothing_to_learn(spark, dates, want):
    sales = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "sale_customer_id bigint, sale_date string")
    assert {r[0]: r[1] for r in buy_probabilities(sales, "2024-07-01").collect()} == want
