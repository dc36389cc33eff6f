"""Operators against brute-force versions, on built inputs with repeats, NULLs and a hot key."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.jobs import feed, staged
from dimforge.operators.numbering import ascending, dense_ids, descending
from dimforge.operators.tokens import token_frequency, token_pairs
from dimforge.operators.windows import prefix_max_before
from dimforge.plans.checks import foreign_key_check
from dimforge.schema import SNOWFLAKE_EDGES, WAREHOUSE_TABLES
from dimforge.session import discard, exists, finished, read_table, stored


def hot_rows(spark, n=3000):
    # A third of the rows share one key, some keys are NULL, some rows repeat.
    rows = [(i % 3 == 0 and 7 or (None if i % 17 == 0 else i % 101), i % 5, f"t{i % 11}") for i in range(n)]
    rows += rows[:50]
    return spark.createDataFrame(rows, "k int, v int, s string")


def test_dense_ids_equal_a_global_row_number(spark):
    df = hot_rows(spark)
    order = [ascending("k"), descending("v"), ascending("s")]
    got = dense_ids(df, order, "n").groupBy("k", "v", "s").agg(F.collect_set("n").alias("ns"))
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order))).groupBy("k", "v", "s").agg(
        F.collect_set("n").alias("ns")
    )
    norm = lambda d: sorted(((r["k"] is None, r["k"] or 0), r["v"], r["s"], tuple(sorted(r["ns"]))) for r in d.collect())
    assert norm(got) == norm(want)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    df = hot_rows(spark).repartition(parts)
    ids = sorted(r["n"] for r in dense_ids(df, ["k", "v", "s"], "n", start=0).select("n").collect())
    assert ids == list(range(len(ids)))


def test_prefix_max_before_matches_brute_force(spark):
    rows = [(i // 3, (i * 37) % 23) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {(r["k"], r["v"]): r["p"] for r in prefix_max_before(df, "k", "v", "p").collect()}
    for k, v in rows:
        earlier = [b for a, b in rows if a < k]
        assert got[(k, v)] == (max(earlier) if earlier else None)


def test_token_counts_match_python(spark):
    # Made-up product names with repeats, stop words, double spaces and case.
    names = ["Red Ball", "red  ball ball", "Name Tag id", None, "Ölfilter date", "Red Ball"]
    df = spark.createDataFrame([(n,) for n in names], "product_name string")
    freq = {r["token"]: r["freq"] for r in token_frequency(df, "product_name").collect()}
    want, pairs = {}, {}
    for n in names:
        if n is None:
            continue
        toks = [t for t in n.lower().split(" ") if t and t not in ("id", "name", "date")]
        for t in toks:
            want[t] = want.get(t, 0) + 1
        uniq = sorted(set(toks), key=lambda t: t.encode())
        for i, a in enumerate(uniq):
            for b in uniq[i + 1:]:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    assert freq == want
    got_pairs = {(r["token_a"], r["token_b"]): r["weight"] for r in token_pairs(df, "product_name").collect()}
    assert got_pairs == pairs


def test_approx_customers_within_bound(spark, sf001):
    approx = {r["customer_country"]: r["approx_customers"] for r in staged.approx_customers_by_country(spark, sf001).collect()}
    rows = read_table(spark, sf001, "sale_records").selectExpr(
        "CASE WHEN trim(customer_country) = '' THEN NULL ELSE trim(customer_country) END AS c", "sale_customer_id"
    )
    exact = {r["c"]: r["n"] for r in rows.groupBy("c").agg(F.countDistinct("sale_customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[c] - exact[c]) <= 0.05 * max(exact[c], 1) for c in exact]
    assert sum(close) >= 0.95 * len(close)


def test_message_encode_round_trip(spark, sf0001):
    encoded = staged.message_encode(spark, sf0001).collect()
    source = read_table(spark, sf0001, "sale_records").collect()
    assert len(encoded) == len(source)
    values = [json.loads(r["msg_value"]) for r in encoded]
    assert all(len(v) == 51 and all(isinstance(x, str) for x in v.values()) for v in values)
    by_key = {}
    for r in source:
        key = f"{r['source_file']}-{'' if r['id'] is None else r['id']}"
        by_key.setdefault(key, []).append(r)
    for m, v in zip(encoded, values):
        assert m["msg_key"] in by_key
        assert v["_file"] == by_key[m["msg_key"]][0]["source_file"]


def test_report_is_stored_in_key_order(spark, sf001):
    published = staged.report_publish(spark, sf001)
    folder = published.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    ids = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            ids += pq.read_table(os.path.join(folder, name)).column("id").to_pylist()
    assert ids == sorted(ids)
    assert sorted(ids) == sorted(r["id"] for r in read_table(spark, sf001, "store_members").collect())


@pytest.mark.parametrize("job,table,key", [
    (feed.product_member_upsert, "product_members", ["source_file", "source_id"]),
    (feed.store_member_upsert, "store_members", ["source_file", "store_email"]),
])
def test_upsert_keeps_stored_members_and_adds_unseen_keys(spark, sf001, job, table, key):
    stored = read_table(spark, sf001, table)
    out = job(spark, sf001)
    assert out.select(*key).distinct().count() == out.count()
    assert stored.exceptAll(out.select(*stored.columns)).count() == 0
    top = stored.agg(F.max("id")).first()[0]
    new_ids = sorted(r["id"] for r in out.where(F.col("id") > top).collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))


def test_plans_have_no_python_evaluation(spark, sf001):
    from dimforge.jobs import marts, snowflake

    for df in (marts.rpt_sales_product(spark, sf001), feed.message_decode(spark, sf001), snowflake.per_row_fact_sale(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.fixture
def many_ranges(spark):
    """Turn off coalescing of shuffle partitions so range partitioning really splits small inputs."""
    keys = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], "13")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_dense_ids_over_many_ranges_with_a_hot_key(spark, many_ranges):
    df = hot_rows(spark, 5000)
    numbered = dense_ids(df, ["k", "v", "s"], "n", start=1)
    assert numbered.rdd.getNumPartitions() > 1
    got = sorted((r["n"], (r["k"] is not None, r["k"] or 0), r["v"], r["s"]) for r in numbered.collect())
    assert [n for n, *_ in got] == list(range(1, len(got) + 1))
    keys = [rest for _, *rest in got]
    assert keys == sorted(keys)


def test_distinct_rows_are_numbered_over_many_ranges(spark, many_ranges):
    df = hot_rows(spark, 5000).distinct()
    order = [ascending("k"), descending("v"), ascending("s")]
    got = dense_ids(df, order, "n", unique=True)
    assert got.rdd.getNumPartitions() > 1
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_prefix_max_over_many_ranges(spark, many_ranges):
    rows = [(i // 2, (i * 53) % 31) for i in range(400)]
    got = {(r["k"], r["v"]): r["p"] for r in prefix_max_before(spark.createDataFrame(rows, "k int, v int"), "k", "v", "p").collect()}
    for k, v in rows:
        earlier = [b for a, b in rows if a < k]
        assert got[(k, v)] == (max(earlier) if earlier else None)


def test_a_finished_step_leaves_only_its_result(spark):
    steps = []

    def step():
        steps.append(stored(spark.range(5), "on-the-way"))
        return steps[0].where("id > 2")

    earlier = stored(spark.range(2), "earlier")
    result = finished(step, "result")
    assert not exists(spark, steps[0].inputFiles()[0])
    discard(steps[0])
    assert (earlier.count(), result.count()) == (2, 2)


def test_members_as_many_as_facts_are_not_broadcast(spark):
    n = 1000
    members = {name: spark.range(n) for name in WAREHOUSE_TABLES if name != "fact_sale"}
    members["dim_customer"] = members["dim_customer"].withColumn("pet_id", F.col("id") + 1)
    keys = [fk for child, fk, _ in SNOWFLAKE_EDGES if child == "fact_sale"]
    facts = spark.range(n).select("id", *[F.when(F.col("id") > 0, F.col("id") % 7).alias(k) for k in keys])
    found = foreign_key_check({**members, "fact_sale": facts}, SNOWFLAKE_EDGES)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    counts = {(r["child"], r["fk_column"]): (r["checked"], r["orphans"]) for r in found.collect()}
    assert counts.pop(("dim_customer", "pet_id")) == (n, 1)
    assert set(counts.values()) == {(n - 1, 0)}
