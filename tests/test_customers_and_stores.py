"""Hot keys, restarts and failures of the jobs on customers, store totals and replaced tables, on made-up rows."""

import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimforge.jobs import feed, files
from dimforge.plans.audits import counted_rows, missing_keys
from dimforge.plans.customers import common_buyers, without_inactive_customers
from dimforge.plans.row_lookup import KEYS, ROW, facts_by_row, stored_members
from dimforge.schema import EXPORT_NAMES, STAGED_NAMES


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.mark.parametrize("part", [4, 256])
def test_common_buyers_with_a_hot_product_and_a_customer_who_bought_everything(spark, part):
    rng = random.Random(part)
    baskets = defaultdict(set, {0: set(range(60))})
    for customer in range(1, 80):
        baskets[customer] = {7, *rng.sample(range(60), rng.randint(0, 9))}
    want = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    bought = spark.createDataFrame([(c, p) for c, basket in baskets.items() for p in basket], "c bigint, p bigint")
    found = common_buyers(bought, "c", "p", part).collect()
    assert len(found) == len(want) and {(r["a"], r["b"]): r["common"] for r in found} == want


def test_keys_come_from_stored_members_without_shuffling_them(spark):
    facts = spark.range(50).select(F.col("id").alias(ROW), F.lit("1/2/2024").alias("sale_date"), F.lit(1).alias("sale_quantity"), F.lit(2).alias("sale_total_price"))
    members = {k: facts.where(F.col(ROW) % (i + 2) != 0).select((1000 * i + F.col(ROW)).alias("id"), ROW) for i, k in enumerate(KEYS)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = facts_by_row(facts, stored_members(members, 50))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = found.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(got) == 50 and all(r[k] == (1000 * i + r[ROW] if r[ROW] % (i + 2) else None) for r in got for i, k in enumerate(KEYS))


def test_audits_report_a_lost_fact(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/sale_messages.parquet")
    tables = feed.feed_warehouse(spark, sf0001)
    whole = counted_rows(messages, tables["fact_sale"], tables["dim_product"]).first()
    less = tables["fact_sale"].where("id != 1")
    assert whole["fact_rows"] == whole["source_rows"] and counted_rows(messages, less, tables["dim_product"]).first()["fact_rows"] == whole["fact_rows"] - 1
    without = tables["fact_sale"].withColumn("store_id", F.lit(None))
    assert missing_keys(without).first()["missing_stores"] == whole["fact_rows"]


def test_loaded_files_keep_the_order_of_the_export_columns(spark, sf0001):
    assert files.staged_files_load(spark, sf0001).columns == [*EXPORT_NAMES, "source_file", "load_batch_id", "row_no"]


@pytest.mark.parametrize("job", [lambda staged: without_inactive_customers(staged, "2023-01-01")])
def test_staged_rows_stay_where_they_are_if_few_keys_decide(spark, job):
    names = [c for c in STAGED_NAMES if c not in ("source_file", "loaded_at", "sale_customer_id", "sale_date")]
    rows = spark.createDataFrame(
        [("a", 1, 1, "1/2/2020"), ("a", 2, 1, "1/2/2024"), ("b", 1, 2, "1/2/2020")],
        "source_file string, loaded_at int, sale_customer_id long, sale_date string",
    ).select("*", *[F.lit("x").alias(c) for c in names])
    got = job(rows)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    kept = {(r["source_file"], r["loaded_at"], r["customer_email"]) for r in got.collect()}
    assert kept in ({("a", 2, "x"), ("b", 1, "x")}, {("a", 1, "x"), ("a", 2, "x"), ("b", 1, None)})
