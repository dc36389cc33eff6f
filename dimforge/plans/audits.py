"""Audits of loads, messages and member rules.

Each audit answers one operational question with grouped aggregates and
joins: which loads arrived late, which messages were really sent twice, which
source ids carry conflicting versions, how much revenue the distinct rules
keep, and how the three member rules compare on the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null, guarded_date, trim_spaces
from dimforge.operators.windows import prefix_max_before, total_before
from dimforge.plans import distinct
from dimforge.plans.first_seen import first_seen_tables
from dimforge.plans.per_row import per_row_tables, with_row_uid
from dimforge.schema import STAGED_NAMES, TEXT_COLUMNS


def late_loads(staged: DataFrame) -> DataFrame:
    """Loads whose newest sale is older than the newest sale of some load made strictly earlier."""
    loads = (
        staged.select("source_file", "loaded_at", guarded_date("sale_date").alias("_day"))
        .groupBy("source_file", "loaded_at")
        .agg(F.max("_day").alias("newest_sale"))
        .where(F.col("newest_sale").isNotNull())
    )
    scanned = prefix_max_before(loads, "loaded_at", "newest_sale", "prior_newest_sale")
    return scanned.where(F.col("prior_newest_sale") > F.col("newest_sale")).select(
        "source_file", "loaded_at", "newest_sale", "prior_newest_sale"
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with the same key and value sent more than once."""
    per_partition = messages.groupBy("msg_key", "msg_value", "topic_partition").agg(
        F.count(F.lit(1)).alias("_n"), F.min("published_at").alias("_first"), F.max("published_at").alias("_last")
    )
    groups = per_partition.groupBy("msg_key", "msg_value").agg(
        F.sum("_n").alias("copies"),
        F.min("_first").alias("first_published"),
        F.max("_last").alias("last_published"),
        F.count(F.lit(1)).alias("partitions"),
    )
    return groups.where(F.col("copies") > 1).select(
        "msg_key", F.col("copies").cast("bigint"), "first_published", "last_published",
        F.col("partitions").cast("bigint"),
    )


def customer_version_conflicts(staged: DataFrame) -> DataFrame:
    """Source customer ids with more than one trimmed attribute version within one file."""
    attrs = [
        trim_spaces(c).alias(c)
        for c in ["customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_postal_code"]
    ] + [F.col("customer_age")]
    versions = (
        staged.where(F.col("sale_customer_id").isNotNull())
        .select("source_file", "sale_customer_id", *attrs)
        .groupBy("source_file", "sale_customer_id", "customer_first_name", "customer_last_name", "customer_email",
                 "customer_country", "customer_postal_code", "customer_age")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("source_file", "sale_customer_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
        .where(F.col("versions") >= 2)
        .select("source_file", "sale_customer_id", F.col("versions").cast("bigint"), F.col("rows").cast("bigint"))
    )


def revenue_conservation(staged: DataFrame) -> DataFrame:
    """Per load batch: staged rows and revenue against the distinct fact rows and revenue built from it."""
    tables = distinct.build_dimensions(staged)
    batches = tables["load_batches"]
    rows = distinct.stamp_batches(staged, batches)
    resolved = distinct.fact_rows(rows, tables).distinct()
    kept = resolved.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sale_total_price").alias("fact_revenue")
    )
    source = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum("sale_total_price").alias("source_revenue")
    )
    out = batches.select("batch_id", "source_file", "loaded_at").join(source, "batch_id", "left").join(kept, "batch_id", "left")
    return out.select(
        "source_file", "loaded_at",
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.col("source_revenue").cast("decimal(22,2)").alias("source_revenue"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.col("fact_revenue").cast("decimal(22,2)").alias("fact_revenue"),
        (F.coalesce(F.col("fact_rows"), F.lit(0)) - F.coalesce(F.col("source_rows"), F.lit(0))).cast("bigint").alias("row_delta"),
        (F.col("fact_revenue").cast("decimal(22,2)") - F.col("source_revenue").cast("decimal(22,2)")).alias("revenue_delta"),
    )


def counted_rows(messages: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """The sizes of a feed and of two tables of the warehouse built from it; a lost or doubled fact shows here."""
    sizes = [table.agg(F.count(F.lit(1)).alias(name)) for name, table in [("source_rows", messages), ("fact_rows", facts), ("products", products)]]
    return sizes[0].join(sizes[1], F.lit(True)).join(sizes[2], F.lit(True))


# Counts of facts without a key, by the key.
MISSING_KEYS = {
    "missing_customers": "customer_id", "missing_seller": "seller_id", "missing_products": "product_id",
    "missing_suppliers": "supplier_id", "missing_stores": "store_id", "missing_categories": "category_id",
}


def missing_keys(facts: DataFrame) -> DataFrame:
    """How many built facts have a NULL in each foreign key."""
    return facts.agg(*[F.count_if(F.col(key).isNull()).cast("bigint").alias(name) for name, key in MISSING_KEYS.items()])


def staged_as_events(staged: DataFrame) -> DataFrame:
    """Staged rows cleansed like the message feed (edge characters stripped, blank as NULL)."""
    return staged.select(*_cleansed())


def _cleansed() -> list[Column]:
    return [blank_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in STAGED_NAMES]


def event_ids(rows: DataFrame) -> DataFrame:
    """Add ``_event_id`` in order of arrival, ``STAGED_ORDER``, to rows that have a ``source_row_uid``.

    A load's rows stand together in both orders, and one after another in the same way. Only where
    a load begins differs, so the rows need not be sorted again.
    """
    loads = rows.groupBy("source_file", "loaded_at").agg(F.min("source_row_uid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    loads = total_before(loads, ["loaded_at", "source_file"], "_rows", "_before")
    begins = loads.select(
        F.col("source_file").alias("_file"), F.col("loaded_at").alias("_at"), (F.col("_before") + 1 - F.col("_first")).alias("_shift")
    )
    same_load = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("loaded_at").eqNullSafe(F.col("_at"))
    return rows.join(begins, same_load).withColumn("_event_id", F.col("source_row_uid") + F.col("_shift")).drop("_file", "_at", "_shift")


def numbered_events(rows: DataFrame) -> DataFrame:
    """Cleansed events with their ``_event_id`` from rows that have a ``source_row_uid``."""
    return event_ids(rows).select(*_cleansed(), "_event_id")


DIMENSION_TABLES = ["dim_category", "dim_pet", "dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier"]


def warehouse_summary(mode: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row of table sizes, fact revenue and NULL keys for one built warehouse (one small aggregate per table)."""
    parts = [
        tables[name].agg(F.lit(name).alias("_t"), F.count(F.lit(1)).alias("_n")) for name in DIMENSION_TABLES
    ]
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    pivoted = sizes.groupBy().pivot("_t", DIMENSION_TABLES).agg(F.first("_n"))
    fact = tables["fact_sale"].agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("total_revenue"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer_keys"),
        F.count_if(F.col("store_id").isNull()).cast("bigint").alias("null_store_keys"),
        F.count_if(F.col("category_id").isNull()).cast("bigint").alias("null_category_keys"),
        F.lit(1).alias("_j"),
    )
    return pivoted.withColumn("_j", F.lit(1)).join(fact, "_j").select(
        F.lit(mode).alias("mode"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(f"{name}_rows") for name in DIMENSION_TABLES],
        F.col("fact_rows").cast("bigint"), "total_revenue", "null_customer_keys", "null_store_keys", "null_category_keys",
    )


def mode_reconciliation(staged: DataFrame) -> DataFrame:
    """Sizes, revenue and NULL keys of the distinct, per-row and first-seen warehouses built from the same rows."""
    rows = with_row_uid(staged)
    warehouses = {
        "distinct": distinct.build_distinct(staged),
        "per_row": per_row_tables(rows),
        "first_seen": first_seen_tables(numbered_events(rows)),
    }
    rows = None
    for mode, tables in warehouses.items():
        row = warehouse_summary(mode, tables)
        rows = row if rows is None else rows.unionByName(row)
    return rows
