"""Jobs over the message feed: decoding, the first-seen snowflake, its checks and member upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.jobs import sql_text as sql
from dimforge.plans import checks
from dimforge.plans.audits import counted_rows, missing_keys, repeated_messages
from dimforge.plans.first_seen import FEED_ORDER, build_dimension, build_facts, build_first_seen
from dimforge.plans.staging import product_member_additions, store_member_additions
from dimforge.schema import EXPORT_NAMES, SNOWFLAKE_EDGES
from dimforge.session import discard, exists, read_table, stored, work_path
from dimforge.sources.messages import decode_messages


def feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The feed decoded to typed events, with their topic position."""
    return decode_messages(read_table(spark, folder, "sale_messages"), keep=FEED_ORDER)


def feed_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The first-seen snowflake built from the whole feed in arrival order."""
    return build_first_seen(feed_events(spark, folder), FEED_ORDER)


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every feed message into the 50 typed export columns plus its source file."""
    return feed_events(spark, folder).drop(*FEED_ORDER)


def first_seen_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    """Pet members of the feed: one per (type, name, breed, file), first event wins."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_pet")


def first_seen_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer members of the feed: one per (source id, file), attributes and pet of the first event."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_customer")


def first_seen_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller members of the feed: one per (source id, file)."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_seller")


def first_seen_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier members of the feed: one per (e-mail, file); the name is not part of the key."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_supplier")


def first_seen_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store members of the feed: one per (e-mail, file); a later second phone number is not recorded."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_store")


def first_seen_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category members of the feed: one per non-blank pet category and file."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_category")


def first_seen_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product members of the feed: one per (source id, file), dates kept as text."""
    return build_dimension(feed_events(spark, folder), FEED_ORDER, "dim_product")


def first_seen_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per message with keys resolved by natural key, NULL where a dimension rejects the event."""
    return build_facts(feed_events(spark, folder), FEED_ORDER)[0]


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, and the facts and products of the warehouse built from them, side by side."""
    facts, members = build_facts(feed_events(spark, folder), FEED_ORDER)
    return counted_rows(read_table(spark, folder, "sale_messages"), facts, members["dim_product"])


def missing_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the feed warehouse with a NULL in each foreign key (it does not look for orphans)."""
    return missing_keys(build_facts(feed_events(spark, folder), FEED_ORDER)[0])


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys on the seven snowflake edges of the feed warehouse (a correct build has none)."""
    return checks.foreign_key_check(feed_warehouse(spark, folder), SNOWFLAKE_EDGES)


# Pets removed by the cascade-delete job.
DELETED_PET_TYPE = "lizard"


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete lizard pets with their customers and those customers' facts; rewrite the three tables."""
    tables = feed_warehouse(spark, folder)
    out = work_path(spark, "cascade_delete")
    before = checks.rewrite_tables(spark, {t: tables[t] for t in ["dim_pet", "dim_customer", "fact_sale"]}, f"{out}/before")
    doomed = before["dim_pet"].where(F.col("pet_type") == F.lit(DELETED_PET_TYPE))
    result = checks.cascade_delete(before, doomed)
    after = checks.rewrite_tables(spark, {t: result[t] for t in ["dim_pet", "dim_customer", "fact_sale"]}, f"{out}/after")
    rows = None
    for table in ["dim_pet", "dim_customer", "fact_sale"]:
        n_before = before[table].count()
        n_after = after[table].count()
        row = spark.range(1).select(
            F.lit(table).alias("table_name"),
            F.lit(n_before).cast("bigint").alias("rows_before"),
            F.lit(n_before - n_after).cast("bigint").alias("rows_deleted"),
            F.lit(n_after).cast("bigint").alias("rows_after"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def message_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages really sent more than once (same key and value), which count as separate sales."""
    return repeated_messages(read_table(spark, folder, "sale_messages"))


def _upsert(spark: SparkSession, folder: str, table: str, additions, target: str | None) -> DataFrame:
    target = target or work_path(spark, table)
    if not exists(spark, target):
        read_table(spark, folder, table).write.parquet(target)
    current = spark.read.parquet(target)
    # The new members are stored first: a table can't be read while it is added to.
    added = stored(additions(feed_events(spark, folder), current, FEED_ORDER), "members")
    added.write.mode("append").parquet(target)
    discard(added)
    return spark.read.parquet(target)


def product_member_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append product members for unseen (file, source id) keys of the feed to the products stored at ``target``.

    Where nothing is stored yet, or without a target, it starts from a copy of the ``product_members`` table.
    """
    return _upsert(spark, folder, "product_members", product_member_additions, target)


def store_member_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append store members for unseen (file, store e-mail) keys of the feed to the stores stored at ``target``.

    Where nothing is stored yet, or without a target, it starts from a copy of the ``store_members`` table.
    """
    return _upsert(spark, folder, "store_members", store_member_additions, target)


# Reference SQL (DuckDB) for the feed jobs, written directly over sale_messages.
_EVENTS = f"(SELECT *, row_number() OVER (ORDER BY topic_partition, msg_offset) AS ev FROM {sql.decoded_messages()})"

DECODED_MESSAGES_SQL = f"SELECT {', '.join(EXPORT_NAMES)}, source_file FROM {sql.decoded_messages()}"


def _first_seen(key: list[str], admit: str, attrs: list[str], out: str) -> str:
    """Members in order of first event: one per key (NULLs equal), attributes of the first event."""
    keys = ", ".join(key)
    cols = ", ".join(dict.fromkeys(key + attrs))
    return f"""
SELECT CAST(row_number() OVER (ORDER BY ev) AS BIGINT) AS id, {out}
FROM (SELECT {cols}, ev, row_number() OVER (PARTITION BY {keys} ORDER BY ev) AS rn FROM e WHERE {admit})
WHERE rn = 1
"""


_PET = _first_seen(
    ["customer_pet_type", "customer_pet_name", "customer_pet_breed", "source_file"],
    "(customer_pet_type IS NOT NULL OR customer_pet_name IS NOT NULL OR customer_pet_breed IS NOT NULL)", [],
    "customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed, source_file",
)
_CUSTOMER_ATTRS = ["customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
                   "customer_postal_code"]
_CUSTOMER_RAW = _first_seen(
    ["sale_customer_id", "source_file"], "sale_customer_id IS NOT NULL AND source_file IS NOT NULL",
    _CUSTOMER_ATTRS + ["customer_pet_type", "customer_pet_name", "customer_pet_breed"],
    ", ".join(_CUSTOMER_ATTRS) + ", customer_pet_type, customer_pet_name, customer_pet_breed, "
    "sale_customer_id AS source_id, source_file",
)
_CUSTOMER = f"""
SELECT c.id, {', '.join('c.' + a for a in _CUSTOMER_ATTRS)}, p.id AS pet_id, c.source_id, c.source_file
FROM ({_CUSTOMER_RAW}) c LEFT JOIN ({_PET}) p
  ON p.pet_type IS NOT DISTINCT FROM c.customer_pet_type AND p.pet_name IS NOT DISTINCT FROM c.customer_pet_name
 AND p.pet_breed IS NOT DISTINCT FROM c.customer_pet_breed AND p.source_file IS NOT DISTINCT FROM c.source_file
"""
_SELLER_ATTRS = ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]
_SELLER = _first_seen(
    ["sale_seller_id", "source_file"], "sale_seller_id IS NOT NULL AND source_file IS NOT NULL", _SELLER_ATTRS,
    ", ".join(_SELLER_ATTRS) + ", sale_seller_id AS source_id, source_file",
)
_SUPPLIER_ATTRS = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
                   "supplier_city", "supplier_country"]
_SUPPLIER = _first_seen(
    ["supplier_email", "source_file"], "supplier_email IS NOT NULL AND source_file IS NOT NULL", _SUPPLIER_ATTRS,
    ", ".join(_SUPPLIER_ATTRS) + ", source_file",
)
_STORE_ATTRS = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
_STORE = _first_seen(
    ["store_email", "source_file"], "store_email IS NOT NULL AND source_file IS NOT NULL", _STORE_ATTRS,
    ", ".join(_STORE_ATTRS) + ", source_file",
)
_CATEGORY = _first_seen(["pet_category", "source_file"], "pet_category IS NOT NULL", [], "pet_category AS category, source_file")
_PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight", "product_color",
    "product_size", "product_brand", "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
]
_PRODUCT = _first_seen(
    ["sale_product_id", "source_file"], "sale_product_id IS NOT NULL AND source_file IS NOT NULL", _PRODUCT_ATTRS,
    ", ".join(_PRODUCT_ATTRS) + ", sale_product_id AS source_id, source_file",
)
_FACT = f"""
SELECT CAST(e.ev AS BIGINT) AS id, e.sale_date, cu.id AS customer_id, se.id AS seller_id, pr.id AS product_id,
       st.id AS store_id, su.id AS supplier_id, ca.id AS category_id, e.sale_quantity, e.sale_total_price, e.source_file
FROM e
LEFT JOIN ({_CUSTOMER}) cu ON cu.source_id = e.sale_customer_id AND cu.source_file = e.source_file
LEFT JOIN ({_SELLER}) se ON se.source_id = e.sale_seller_id AND se.source_file = e.source_file
LEFT JOIN ({_PRODUCT}) pr ON pr.source_id = e.sale_product_id AND pr.source_file = e.source_file
LEFT JOIN ({_STORE}) st ON st.store_email = e.store_email AND st.source_file = e.source_file
LEFT JOIN ({_SUPPLIER}) su ON su.supplier_email = e.supplier_email AND su.source_file = e.source_file
LEFT JOIN ({_CATEGORY}) ca ON ca.category = e.pet_category AND ca.source_file IS NOT DISTINCT FROM e.source_file
"""


def _over_events(body: str) -> str:
    return f"WITH e AS {_EVENTS} {body}"


FEED_PET_SQL = _over_events(_PET)
FEED_CUSTOMER_SQL = _over_events(_CUSTOMER)
FEED_SELLER_SQL = _over_events(_SELLER)
FEED_SUPPLIER_SQL = _over_events(_SUPPLIER)
FEED_STORE_SQL = _over_events(_STORE)
FEED_CATEGORY_SQL = _over_events(_CATEGORY)
FEED_PRODUCT_SQL = _over_events(_PRODUCT)
FEED_FACT_SQL = _over_events(_FACT)

FEED_ROW_COUNTS_SQL = _over_events(f"""
SELECT CAST((SELECT count(*) FROM sale_messages) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM e) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM ({_PRODUCT})) AS BIGINT) AS products
""")

FEED_MISSING_KEYS_SQL = _over_events(f"""
SELECT CAST(count_if(customer_id IS NULL) AS BIGINT) AS missing_customers,
       CAST(count_if(seller_id IS NULL) AS BIGINT) AS missing_seller,
       CAST(count_if(product_id IS NULL) AS BIGINT) AS missing_products,
       CAST(count_if(supplier_id IS NULL) AS BIGINT) AS missing_suppliers,
       CAST(count_if(store_id IS NULL) AS BIGINT) AS missing_stores,
       CAST(count_if(category_id IS NULL) AS BIGINT) AS missing_categories
FROM ({_FACT})
""")

REPEATED_MESSAGES_SQL = """
SELECT msg_key, CAST(count(*) AS BIGINT) AS copies, min(published_at) AS first_published,
       max(published_at) AS last_published, CAST(count(DISTINCT topic_partition) AS BIGINT) AS partitions
FROM sale_messages GROUP BY msg_key, msg_value HAVING count(*) > 1
"""

_EDGES = [
    ("dim_customer", "pet_id", "dim_pet", _CUSTOMER, _PET),
    ("fact_sale", "customer_id", "dim_customer", _FACT, _CUSTOMER),
    ("fact_sale", "seller_id", "dim_seller", _FACT, _SELLER),
    ("fact_sale", "product_id", "dim_product", _FACT, _PRODUCT),
    ("fact_sale", "store_id", "dim_store", _FACT, _STORE),
    ("fact_sale", "supplier_id", "dim_supplier", _FACT, _SUPPLIER),
    ("fact_sale", "category_id", "dim_category", _FACT, _CATEGORY),
]
FEED_FOREIGN_KEYS_SQL = _over_events(" UNION ALL ".join(
    f"SELECT '{child}' AS child, '{fk}' AS fk_column, '{parent}' AS parent, CAST(count(*) AS BIGINT) AS checked, "
    f"CAST(count_if({fk} NOT IN (SELECT id FROM ({parent_sql}))) AS BIGINT) AS orphans "
    f"FROM ({child_sql}) WHERE {fk} IS NOT NULL"
    for child, fk, parent, child_sql, parent_sql in _EDGES
))

CASCADE_DELETE_SQL = "WITH e AS " + _EVENTS + f"""
, pets AS ({_PET}), customers AS ({_CUSTOMER}), facts AS ({_FACT}),
gone_pets AS (SELECT id FROM pets WHERE pet_type = 'lizard'),
gone_customers AS (SELECT id FROM customers WHERE pet_id IN (SELECT id FROM gone_pets)),
gone_facts AS (SELECT id FROM facts WHERE customer_id IN (SELECT id FROM gone_customers))
SELECT 'dim_pet' AS table_name, CAST((SELECT count(*) FROM pets) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM gone_pets) AS BIGINT) AS rows_deleted,
       CAST((SELECT count(*) FROM pets) - (SELECT count(*) FROM gone_pets) AS BIGINT) AS rows_after
UNION ALL
SELECT 'dim_customer', CAST((SELECT count(*) FROM customers) AS BIGINT), CAST((SELECT count(*) FROM gone_customers) AS BIGINT),
       CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM gone_customers) AS BIGINT)
UNION ALL
SELECT 'fact_sale', CAST((SELECT count(*) FROM facts) AS BIGINT), CAST((SELECT count(*) FROM gone_facts) AS BIGINT),
       CAST((SELECT count(*) FROM facts) - (SELECT count(*) FROM gone_facts) AS BIGINT)
"""
