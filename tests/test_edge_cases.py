"""Small hand-built inputs where the member rules and the cleansing rules must give known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions import blank_to_null, fill_unknown, guarded_date, leading_date, lenient_number_sql, trim_spaces
from dimforge.operators.aggregates import pearson
from dimforge.plans import distinct, first_seen, marts, per_row
from dimforge.plans.audits import event_ids, mode_reconciliation, staged_as_events
from dimforge.plans.first_seen import STAGED_ORDER, build_first_seen, number_events
from dimforge.schema import EXPORT_NAMES, STAGED_SCHEMA

LOADED = dt.datetime(2025, 1, 6, 12, 0, 0)


def staged(spark, rows):
    """Staged rows: every column NULL unless given; all other values equal across rows."""
    base = {n: None for n in STAGED_SCHEMA.names}
    base.update(
        customer_last_name="Lee", customer_age=30, customer_email="c@example.com", customer_country="Norland",
        customer_pet_type="cat", customer_pet_name="Tom", customer_pet_breed="tabby",
        sale_seller_id=9, seller_first_name="Sam", product_name="Ball", sale_product_id=5,
        product_price=Decimal("10.00"), sale_quantity=1, sale_date="3/4/2021", store_name="Shop",
        supplier_name="Sup", supplier_email="s@example.com", loaded_at=LOADED,
    )
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[n] for n in STAGED_SCHEMA.names))
    return spark.createDataFrame(data, STAGED_SCHEMA)


# One input, three answers: two versions of customer 1 in a.csv (padding), two of
# customer 2 (name change), a row without customer, and a second file.
THREE_RULES = [
    dict(source_file="a.csv", id=1, sale_customer_id=1, customer_first_name="Ann", pet_category="Cats", store_email="x@example.com", sale_total_price=Decimal("10.00")),
    dict(source_file="a.csv", id=2, sale_customer_id=1, customer_first_name=" Ann ", pet_category="Cats", store_email="x@example.com", sale_total_price=Decimal("10.00")),
    dict(source_file="a.csv", id=3, sale_customer_id=2, customer_first_name="Bo", pet_category="Dogs", store_email="x@example.com", sale_total_price=Decimal("20.00")),
    dict(source_file="a.csv", id=4, sale_customer_id=2, customer_first_name="Bob", pet_category="Dogs", store_email="x@example.com", sale_total_price=Decimal("30.00")),
    dict(source_file="a.csv", id=5, sale_customer_id=None, customer_first_name="Cy", pet_category=" ", store_email=None, sale_total_price=Decimal("40.00")),
    dict(source_file="b.csv", id=1, sale_customer_id=1, customer_first_name="Ann", pet_category="Cats", store_email="x@example.com", sale_total_price=Decimal("50.00")),
]


def summary(tables):
    fact = tables["fact_sale"]
    return (
        tables["dim_customer"].count(),
        tables["dim_category"].count(),
        tables["dim_store"].count(),
        fact.count(),
        fact.agg(F.sum("sale_total_price")).first()[0],
        fact.where(F.col("customer_id").isNull()).count(),
        fact.where(F.col("store_id").isNull()).count(),
        fact.where(F.col("category_id").isNull()).count(),
    )


def test_distinct_rule(spark):
    tables = distinct.build_distinct(staged(spark, THREE_RULES))
    assert summary(tables) == (4, 4, 3, 7, Decimal("200.00"), 1, 1, 0)
    assert "" in [r["category"] for r in tables["dim_category"].collect()]


def test_per_row_rule(spark):
    tables = per_row.build_per_row(staged(spark, THREE_RULES))
    assert summary(tables) == (6, 6, 6, 6, Decimal("160.00"), 0, 0, 0)
    assert "__UNKNOWN__" in [r["category"] for r in tables["dim_category"].collect()]


def test_first_seen_rule(spark):
    events = staged_as_events(staged(spark, THREE_RULES))
    tables = build_first_seen(events, STAGED_ORDER)
    assert summary(tables) == (3, 3, 2, 6, Decimal("160.00"), 1, 1, 1)
    names = {r["source_id"]: r["customer_first_name"] for r in tables["dim_customer"].where("source_file = 'a.csv'").collect()}
    assert names == {1: "Ann", 2: "Bo"}


def test_text_rules(spark):
    # Made-up cell values covering padding, tabs, no-break and ideographic spaces.
    df = spark.createDataFrame([(" ",), ("\ta",), ("  x  ",), (" ",), ("　",), (None,), ("",)], "v string")
    got = df.select(trim_spaces("v").alias("t"), blank_to_null("v").alias("b"), fill_unknown("v").alias("u")).collect()
    assert [r["t"] for r in got] == ["", "\ta", "x", " ", "　", None, ""]
    assert [r["b"] for r in got] == [None, "a", "x", " ", None, None, None]
    assert [r["u"] for r in got] == ["__UNKNOWN__", "\ta", "x", " ", "　", "__UNKNOWN__", "__UNKNOWN__"]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("+5",), ("1.0",), ("2147483648",), ("4.555",), ("1e0",), ("NaN",), ("10",), ("7,5",)], "v string")
    got = df.selectExpr(
        f"{lenient_number_sql('v', T.IntegerType())} AS i", f"{lenient_number_sql('v', T.DecimalType(3, 2))} AS d"
    ).collect()
    assert [r["i"] for r in got] == [5, None, None, None, None, None, 10, None]
    assert [r["d"] for r in got] == [Decimal("5.00"), Decimal("1.00"), None, Decimal("4.56"), Decimal("1.00"), None, None, None]


def test_dates(spark):
    df = spark.createDataFrame([("3/4/2021",), ("03/04/2021",), ("2/30/2021",), ("2021-03-04",), ("3/4/2021 x",), ("3/4/21",), (" 3/4/2021",)], "v string")
    got = df.select(guarded_date("v").alias("g"), leading_date("v").alias("l")).collect()
    day = dt.date(2021, 3, 4)
    assert [r["g"] for r in got] == [day, day, None, None, None, None, None]
    assert [r["l"] for r in got] == [day, day, None, None, day, None, day]


def test_monthly_lags_count_rows(spark):
    rows = [dict(source_file="a.csv", id=1, sale_date="1/5/2021", sale_total_price=Decimal("100.00")),
            dict(source_file="a.csv", id=2, sale_date="3/5/2021", sale_total_price=Decimal("150.00"))]
    out = {(r["sale_year"], r["sale_month"]): r for r in marts.sales_time(marts.merged_model(staged(spark, rows))).collect()}
    assert out[(2021, 1)]["prev_month_revenue"] == 0 and out[(2021, 1)]["revenue_delta_vs_prev_month"] == 0
    assert out[(2021, 3)]["prev_month_revenue"] == Decimal("100.00")
    assert out[(2021, 3)]["revenue_delta_vs_prev_month"] == Decimal("50.00")
    cal = {(r["sale_year"], r["sale_month"]): r for r in marts.calendar_months(marts.merged_model(staged(spark, rows))).collect()}
    assert cal[(2021, 3)]["prev_month_revenue"] == 0


def test_null_country_and_unrated_product(spark):
    rows = [
        dict(source_file="a.csv", id=1, sale_customer_id=1, customer_country=None, sale_product_id=1, product_rating=None, sale_total_price=Decimal("1.00")),
        dict(source_file="a.csv", id=2, sale_customer_id=2, customer_country="X", sale_product_id=2, product_rating=Decimal("1.00"), sale_total_price=Decimal("2.00")),
        dict(source_file="a.csv", id=3, sale_customer_id=3, customer_country="X", sale_product_id=3, product_rating=Decimal("5.00"), sale_total_price=Decimal("3.00")),
    ]
    model = marts.merged_model(staged(spark, rows))
    customers = {r["customer_source_id"]: r["customers_in_country"] for r in marts.sales_customer(model).collect()}
    assert customers == {1: None, 2: 2, 3: 2}
    quality = {r["product_source_id"]: r for r in marts.product_quality(model).collect()}
    assert quality[1]["is_lowest_rated_product"] == 1
    assert quality[3]["is_highest_rated_product"] == 1


@pytest.mark.parametrize("ratings", [[Decimal("4.00")], [Decimal("3.00"), Decimal("3.00")]])
def test_correlation_is_null_when_undefined(spark, ratings):
    df = spark.createDataFrame([(r, i + 1) for i, r in enumerate(ratings)], "r decimal(3,2), u bigint")
    assert df.agg(pearson("r", "u")).first()[0] is None


def test_empty_input_gives_empty_tables_with_schema(spark):
    empty = spark.createDataFrame([], STAGED_SCHEMA)
    for tables in (distinct.build_distinct(empty), per_row.build_per_row(empty)):
        assert tables["fact_sale"].count() == 0
        assert "sale_total_price" in tables["fact_sale"].columns
    assert marts.sales_product(marts.merged_model(empty)).count() == 0
    assert len(EXPORT_NAMES) == 50


def test_events_are_numbered_alike_from_sorted_rows(spark):
    # Made-up loads whose order by time differs from that by file, with missing and repeated ids.
    loads = [("a.csv", 2), ("b.csv", 0), ("b.csv", 2), ("c.csv", 1)]
    rows = [dict(source_file=f, loaded_at=LOADED + dt.timedelta(days=d), id=i) for f, d in loads for i in (3, None, 1, 3)]
    table = staged(spark, rows).repartition(3, "id")
    got = [tuple(r) for r in event_ids(per_row.with_row_uid(table)).select("_event_id", *STAGED_ORDER).orderBy("_event_id").collect()]
    want = [tuple(r) for r in number_events(table, STAGED_ORDER).select("_event_id", *STAGED_ORDER).orderBy("_event_id").collect()]
    assert got == want and [r[0] for r in got] == list(range(1, 17))


def test_both_numberings_of_a_comparison_share_one_sort(spark, monkeypatch):
    sorted_tables = []
    numbered = per_row.dense_ids
    monkeypatch.setattr(per_row, "dense_ids", lambda *a, **k: sorted_tables.append("rows") or numbered(*a, **k))
    monkeypatch.setattr(first_seen, "dense_ids", lambda *a, **k: sorted_tables.append("events") or numbered(*a, **k))
    found = {r["mode"]: r for r in mode_reconciliation(staged(spark, THREE_RULES)).collect()}
    assert sorted_tables == ["rows"]
    assert [found[m]["dim_customer_rows"] for m in ("distinct", "per_row", "first_seen")] == [4, 6, 3]
    assert [found[m]["fact_rows"] for m in ("distinct", "per_row", "first_seen")] == [7, 6, 6]
