"""Jobs that build the distinct and per-row snowflakes from staged rows, store them, and compare member rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.jobs import sql_text as sql
from dimforge.plans import checks, distinct, marts, per_row
from dimforge.plans.audits import mode_reconciliation as reconcile
from dimforge.plans.audits import revenue_conservation
from dimforge.schema import (
    CUSTOMER_ATTRS,
    PET_SOURCE,
    PRODUCT_ATTRS,
    SELLER_ATTRS,
    SNOWFLAKE_EDGES,
    STAGED_NAMES,
    STORE_ATTRS,
    SUPPLIER_ATTRS,
    WAREHOUSE_TABLES,
)
from dimforge.schema import TEXT_COLUMNS as TEXT_NAMES
from dimforge.session import read_table, work_path
from dimforge.sources.publish import publish_sorted


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records")


def distinct_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The distinct snowflake of the staged rows, dimensions still carrying ``batch_id``."""
    return distinct.build_distinct(_staged(spark, folder))


def distinct_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Categories: one member per distinct trimmed pet category per load batch."""
    staged = _staged(spark, folder)
    return distinct.dim_category(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    """Pets: one member per distinct trimmed (type, name, breed) per load batch."""
    staged = _staged(spark, folder)
    return distinct.dim_pet(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers: one member per distinct trimmed attribute tuple and source id per batch, linked to its pet."""
    staged = _staged(spark, folder)
    rows = distinct.stamp_batches(staged, distinct.load_batches(staged))
    return distinct.dim_customer(rows, distinct.dim_pet(rows))


def distinct_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products: one member per distinct attribute tuple and source id per batch, dates parsed."""
    staged = _staged(spark, folder)
    return distinct.dim_product(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers: one member per distinct trimmed attribute tuple and source id per batch."""
    staged = _staged(spark, folder)
    return distinct.dim_seller(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores: one member per distinct trimmed attribute tuple per batch."""
    staged = _staged(spark, folder)
    return distinct.dim_store(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers: one member per distinct trimmed attribute tuple per batch."""
    staged = _staged(spark, folder)
    return distinct.dim_supplier(distinct.stamp_batches(staged, distinct.load_batches(staged)))


def distinct_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the distinct rules: keys resolved within the batch, then distinct fact tuples."""
    return distinct_warehouse(spark, folder)["fact_sale"]


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite each warehouse table in dependency order and return the stored versions."""
    stored = {}
    for name in WAREHOUSE_TABLES:
        tables[name].write.mode("overwrite").parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    return stored


def distinct_snowflake_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the distinct snowflake, drop batch lineage, check keys, and report validation counts."""
    staged = _staged(spark, folder)
    target = work_path(spark, "distinct_snowflake")
    stored = store_tables(spark, distinct.drop_lineage(distinct.build_distinct(staged)), target)
    checks.require_clean(checks.primary_key_check(stored), checks.foreign_key_check(stored, SNOWFLAKE_EDGES))
    source_rows = staged.count()
    products = stored["dim_product"].count()
    return stored["fact_sale"].agg(
        F.lit(source_rows).cast("bigint").alias("source_rows"),
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.lit(products).cast("bigint").alias("products"),
        *[
            F.count_if(F.col(fk).isNull()).cast("bigint").alias(name)
            for fk, name in [
                ("customer_id", "missing_customers"), ("seller_id", "missing_seller"),
                ("product_id", "missing_products"), ("supplier_id", "missing_suppliers"),
                ("store_id", "missing_stores"), ("category_id", "missing_categories"),
            ]
        ],
    )


def per_row_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The per-row snowflake of the staged rows."""
    return per_row.build_per_row(_staged(spark, folder))


def per_row_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Categories, one per staged row, blanks as the unknown token."""
    return per_row.dim_category(per_row.with_row_uid(_staged(spark, folder), ["pet_category"]))


def per_row_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    """Pets, one per staged row, blanks as the unknown token."""
    return per_row.dim_pet(per_row.with_row_uid(_staged(spark, folder), PET_SOURCE))


def per_row_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, one per staged row, trimmed, pointing at the same row's pet."""
    return per_row.dim_customer(per_row.with_row_uid(_staged(spark, folder), [*CUSTOMER_ATTRS, "sale_customer_id"]))


def per_row_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products, one per staged row, trimmed, with guarded date parsing."""
    return per_row.dim_product(per_row.with_row_uid(_staged(spark, folder), [*PRODUCT_ATTRS, "sale_product_id"]))


def per_row_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers, one per staged row, trimmed, keeping the source id."""
    return per_row.dim_seller(per_row.with_row_uid(_staged(spark, folder), [*SELLER_ATTRS, "sale_seller_id"]))


def per_row_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, one per staged row, blanks as the unknown token."""
    return per_row.dim_store(per_row.with_row_uid(_staged(spark, folder), STORE_ATTRS))


def per_row_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers, one per staged row, blanks as the unknown token."""
    return per_row.dim_supplier(per_row.with_row_uid(_staged(spark, folder), SUPPLIER_ATTRS))


def per_row_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per staged row whose six keys point at that row's members."""
    return per_row.fact_sale(per_row.with_row_uid(_staged(spark, folder), ["sale_date", "sale_quantity", "sale_total_price"]))


# The six marts and the key columns each is stored in order of.
MART_ORDER = {
    "rpt_sales_product": ["product_id"],
    "rpt_sales_customer": ["customer_id"],
    "rpt_sales_time": ["sale_year", "sale_month"],
    "rpt_sales_store": ["store_id"],
    "rpt_sales_supplier": ["supplier_id"],
    "rpt_product_quality": ["product_id"],
}


def warehouse_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts over a stored warehouse, keyed by surrogate ids."""
    model = marts.warehouse_model(tables)
    return {
        "rpt_sales_product": marts.sales_product(model, "product_id"),
        "rpt_sales_customer": marts.sales_customer(model, "customer_id"),
        "rpt_sales_time": marts.sales_time(model),
        "rpt_sales_store": marts.sales_store(model, "store_id"),
        "rpt_sales_supplier": marts.sales_supplier(model, "supplier_id"),
        "rpt_product_quality": marts.product_quality(model, "product_id"),
    }


def refresh(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Replace the per-row warehouse under ``target``, check keys (failing on violations), publish the marts.

    Returns one row per written table: table_name, row_count, null_ids, duplicate_ids (rows sharing an id).
    """
    stored = store_tables(spark, per_row.build_per_row(staged), f"{target}/warehouse")
    profiles = None
    for name, df in stored.items():
        p = checks.key_profile(df, name)
        profiles = p if profiles is None else profiles.unionByName(p)
    profiles = spark.createDataFrame(profiles.collect(), checks.KEY_CHECK_SCHEMA)
    primary = profiles.withColumn("ok", (F.col("null_ids") == 0) & (F.col("duplicate_ids") == 0))
    checks.require_clean(primary, checks.foreign_key_check(stored, SNOWFLAKE_EDGES))
    published = {}
    for name, mart in warehouse_marts(stored).items():
        publish_sorted(mart, f"{target}/marts/{name}", MART_ORDER[name])
        published[name] = spark.read.parquet(f"{target}/marts/{name}")
    rows = profiles.select("table_name", "row_count", "null_ids", F.col("duplicate_rows").alias("duplicate_ids"))
    for name, df in published.items():
        row = df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.lit(0).cast("bigint").alias("null_ids"), F.lit(0).cast("bigint").alias("duplicate_ids"),
        )
        rows = rows.unionByName(row)
    return rows


def warehouse_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the per-row snowflake in ``target`` (a new folder by default), check its keys, then rebuild and publish the six marts from stored tables."""
    return refresh(spark, _staged(spark, folder), target or work_path(spark, "warehouse_refresh"))


def mode_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension sizes, fact rows, revenue and NULL keys of the three member rules on the same rows."""
    return reconcile(_staged(spark, folder))


def revenue_conservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: staged rows and revenue against what the distinct fact keeps."""
    return revenue_conservation(_staged(spark, folder))


# Reference SQL (DuckDB) for the distinct and per-row snowflakes, written directly over sale_records.
_BATCHED_ROWS = """
b AS (SELECT source_file, loaded_at, row_number() OVER (ORDER BY source_file, loaded_at) AS batch_id
      FROM (SELECT DISTINCT source_file, loaded_at FROM sale_records)),
r AS (SELECT s.*, b.batch_id FROM sale_records s JOIN b USING (source_file, loaded_at))
"""


def _numbered(members: str, order: str, columns: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY batch_id, {order}) AS BIGINT) AS id, {columns}, "
        f"CAST(batch_id AS BIGINT) AS batch_id FROM ({members})"
    )


def _nf(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_CATEGORY_MEMBERS = f"SELECT DISTINCT {sql.trim('pet_category')} AS category, batch_id FROM r WHERE pet_category IS NOT NULL AND pet_category <> ''"
_PET_MEMBERS = (
    f"SELECT DISTINCT {sql.trim('customer_pet_type')} AS pet_type, {sql.trim('customer_pet_name')} AS pet_name, "
    f"{sql.trim('customer_pet_breed')} AS pet_breed, batch_id FROM r "
    "WHERE customer_pet_type IS NOT NULL AND customer_pet_type <> ''"
)
_DISTINCT_CATEGORY = _numbered(_CATEGORY_MEMBERS, _nf(["category"]), "category")
_DISTINCT_PET = _numbered(_PET_MEMBERS, _nf(["pet_type", "pet_name", "pet_breed"]), "pet_type, pet_name, pet_breed")
_CUSTOMER_MEMBERS = f"""
SELECT DISTINCT {sql.trim('r.customer_first_name')} AS customer_first_name, {sql.trim('r.customer_last_name')} AS customer_last_name,
       r.customer_age, {sql.trim('r.customer_email')} AS customer_email, {sql.trim('r.customer_country')} AS customer_country,
       {sql.trim('r.customer_postal_code')} AS customer_postal_code, p.id AS pet_id, r.sale_customer_id AS source_id, r.batch_id
FROM r LEFT JOIN ({_DISTINCT_PET}) p
  ON p.batch_id = r.batch_id AND p.pet_type = {sql.trim('r.customer_pet_type')}
 AND p.pet_name = {sql.trim('r.customer_pet_name')} AND p.pet_breed = {sql.trim('r.customer_pet_breed')}
WHERE r.sale_customer_id IS NOT NULL
"""
_DISTINCT_CUSTOMER = _numbered(
    _CUSTOMER_MEMBERS,
    _nf(["source_id", "customer_first_name", "customer_last_name", "customer_email", "customer_country",
         "customer_postal_code", "customer_age", "pet_id"]),
    "customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, "
    "pet_id, source_id",
)
_PRODUCT_COLS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight", "product_color",
    "product_size", "product_brand", "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
]
_PRODUCT_TEXT = ["product_name", "product_category", "product_color", "product_size", "product_brand",
                 "product_material", "product_description"]
_PRODUCT_MEMBERS = "SELECT DISTINCT " + ", ".join(
    f"{sql.trim(c)} AS {c}" if c in _PRODUCT_TEXT
    else f"{sql.guarded_date(c)} AS {c}" if c.endswith("_date") else c
    for c in _PRODUCT_COLS
) + ", sale_product_id AS source_id, batch_id FROM r WHERE sale_product_id IS NOT NULL"
_DISTINCT_PRODUCT = _numbered(_PRODUCT_MEMBERS, _nf(["source_id"] + _PRODUCT_COLS), ", ".join(_PRODUCT_COLS) + ", source_id")
_SELLER_COLS = ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]
_SELLER_MEMBERS = "SELECT DISTINCT " + ", ".join(f"{sql.trim(c)} AS {c}" for c in _SELLER_COLS) + (
    ", sale_seller_id AS source_id, batch_id FROM r WHERE sale_seller_id IS NOT NULL"
)
_DISTINCT_SELLER = _numbered(_SELLER_MEMBERS, _nf(["source_id"] + _SELLER_COLS), ", ".join(_SELLER_COLS) + ", source_id")
_STORE_COLS = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
_STORE_MEMBERS = "SELECT DISTINCT " + ", ".join(f"{sql.trim(c)} AS {c}" for c in _STORE_COLS) + (
    ", batch_id FROM r WHERE store_name IS NOT NULL"
)
_DISTINCT_STORE = _numbered(_STORE_MEMBERS, _nf(_STORE_COLS), ", ".join(_STORE_COLS))
_SUPPLIER_COLS = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
                  "supplier_city", "supplier_country"]
_SUPPLIER_MEMBERS = "SELECT DISTINCT " + ", ".join(f"{sql.trim(c)} AS {c}" for c in _SUPPLIER_COLS) + (
    ", batch_id FROM r WHERE supplier_name IS NOT NULL"
)
_DISTINCT_SUPPLIER = _numbered(_SUPPLIER_MEMBERS, _nf(_SUPPLIER_COLS), ", ".join(_SUPPLIER_COLS))

DISTINCT_CATEGORY_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_CATEGORY}"
DISTINCT_PET_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_PET}"
DISTINCT_CUSTOMER_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_CUSTOMER}"
DISTINCT_PRODUCT_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_PRODUCT}"
DISTINCT_SELLER_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_SELLER}"
DISTINCT_STORE_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_STORE}"
DISTINCT_SUPPLIER_SQL = f"WITH {_BATCHED_ROWS} {_DISTINCT_SUPPLIER}"

_FACT_COLS = ["sale_date", "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id",
              "sale_quantity", "sale_total_price"]
_RESOLVED_FACTS = f"""
SELECT r.batch_id, r.sale_date, cu.id AS customer_id, se.id AS seller_id, pr.id AS product_id, st.id AS store_id,
       su.id AS supplier_id, ca.id AS category_id, r.sale_quantity, r.sale_total_price
FROM r
LEFT JOIN ({_DISTINCT_CATEGORY}) ca ON ca.batch_id = r.batch_id AND ca.category = {sql.trim('r.pet_category')}
LEFT JOIN ({_DISTINCT_CUSTOMER}) cu ON cu.batch_id = r.batch_id AND cu.source_id = r.sale_customer_id
LEFT JOIN ({_DISTINCT_SELLER}) se ON se.batch_id = r.batch_id AND se.source_id = r.sale_seller_id
LEFT JOIN ({_DISTINCT_PRODUCT}) pr ON pr.batch_id = r.batch_id AND pr.source_id = r.sale_product_id
LEFT JOIN (SELECT batch_id, store_name, store_email, min(id) AS id FROM ({_DISTINCT_STORE}) GROUP BY ALL) st
  ON st.batch_id = r.batch_id AND st.store_name = {sql.trim('r.store_name')} AND st.store_email = {sql.trim('r.store_email')}
LEFT JOIN (SELECT batch_id, supplier_name, supplier_email, min(id) AS id FROM ({_DISTINCT_SUPPLIER}) GROUP BY ALL) su
  ON su.batch_id = r.batch_id AND su.supplier_name = {sql.trim('r.supplier_name')}
 AND su.supplier_email = {sql.trim('r.supplier_email')}
"""
DISTINCT_FACT_SQL = f"""
WITH {_BATCHED_ROWS}
SELECT CAST(row_number() OVER (ORDER BY {_nf(_FACT_COLS)}) AS BIGINT) AS id, {', '.join(_FACT_COLS)}
FROM (SELECT DISTINCT {', '.join(_FACT_COLS)} FROM ({_RESOLVED_FACTS}))
"""

REVENUE_CONSERVATION_SQL = f"""
WITH {_BATCHED_ROWS},
kept AS (SELECT batch_id, count(*) AS n, sum(sale_total_price) AS rev
         FROM (SELECT DISTINCT * FROM ({_RESOLVED_FACTS})) GROUP BY batch_id),
src AS (SELECT batch_id, count(*) AS n, sum(sale_total_price) AS rev FROM r GROUP BY batch_id)
SELECT b.source_file, b.loaded_at, CAST(coalesce(src.n, 0) AS BIGINT) AS source_rows,
       CAST(src.rev AS DECIMAL(22,2)) AS source_revenue, CAST(coalesce(kept.n, 0) AS BIGINT) AS fact_rows,
       CAST(kept.rev AS DECIMAL(22,2)) AS fact_revenue,
       CAST(coalesce(kept.n, 0) - coalesce(src.n, 0) AS BIGINT) AS row_delta,
       CAST(kept.rev - src.rev AS DECIMAL(23,2)) AS revenue_delta
FROM b LEFT JOIN src USING (batch_id) LEFT JOIN kept USING (batch_id)
"""

_UID_ROWS = "u AS (SELECT *, row_number() OVER (ORDER BY source_file, loaded_at, id NULLS FIRST) - 1 AS uid FROM sale_records)"


def _unknown(col: str) -> str:
    return f"coalesce(NULLIF({sql.trim(col)}, ''), '__UNKNOWN__')"


PER_ROW_CATEGORY_SQL = f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, {_unknown('pet_category')} AS category, source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
PER_ROW_PET_SQL = (
    f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, {_unknown('customer_pet_type')} AS pet_type, "
    f"{_unknown('customer_pet_name')} AS pet_name, {_unknown('customer_pet_breed')} AS pet_breed, source_file, "
    "CAST(uid AS BIGINT) AS source_row_uid FROM u"
)
PER_ROW_CUSTOMER_SQL = (
    f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, {sql.trim('customer_first_name')} AS customer_first_name, "
    f"{sql.trim('customer_last_name')} AS customer_last_name, customer_age, {sql.trim('customer_email')} AS customer_email, "
    f"{sql.trim('customer_country')} AS customer_country, {sql.trim('customer_postal_code')} AS customer_postal_code, "
    "CAST(uid + 1 AS BIGINT) AS pet_id, sale_customer_id AS source_id, source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
)
PER_ROW_PRODUCT_SQL = f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, " + ", ".join(
    f"{sql.trim(c)} AS {c}" if c in _PRODUCT_TEXT else f"{sql.guarded_date(c)} AS {c}" if c.endswith("_date") else c
    for c in _PRODUCT_COLS
) + ", sale_product_id AS source_id, source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
PER_ROW_SELLER_SQL = f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, " + ", ".join(
    f"{sql.trim(c)} AS {c}" for c in _SELLER_COLS
) + ", sale_seller_id AS source_id, source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
PER_ROW_STORE_SQL = f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, " + ", ".join(
    f"{_unknown(c)} AS {c}" for c in _STORE_COLS
) + ", source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
PER_ROW_SUPPLIER_SQL = f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, " + ", ".join(
    f"{_unknown(c)} AS {c}" for c in _SUPPLIER_COLS
) + ", source_file, CAST(uid AS BIGINT) AS source_row_uid FROM u"
PER_ROW_FACT_SQL = (
    f"WITH {_UID_ROWS} SELECT CAST(uid + 1 AS BIGINT) AS id, sale_date, "
    + ", ".join(f"CAST(uid + 1 AS BIGINT) AS {k}" for k in ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id"])
    + ", sale_quantity, sale_total_price FROM u"
)

_DISTINCT_FACT_ROWS = f"SELECT DISTINCT {', '.join(_FACT_COLS)} FROM ({_RESOLVED_FACTS})"

DISTINCT_BUILD_SQL = f"""
WITH {_BATCHED_ROWS}, f AS ({_DISTINCT_FACT_ROWS})
SELECT CAST((SELECT count(*) FROM sale_records) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM f) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM ({_DISTINCT_PRODUCT})) AS BIGINT) AS products,
       CAST((SELECT count_if(customer_id IS NULL) FROM f) AS BIGINT) AS missing_customers,
       CAST((SELECT count_if(seller_id IS NULL) FROM f) AS BIGINT) AS missing_seller,
       CAST((SELECT count_if(product_id IS NULL) FROM f) AS BIGINT) AS missing_products,
       CAST((SELECT count_if(supplier_id IS NULL) FROM f) AS BIGINT) AS missing_suppliers,
       CAST((SELECT count_if(store_id IS NULL) FROM f) AS BIGINT) AS missing_stores,
       CAST((SELECT count_if(category_id IS NULL) FROM f) AS BIGINT) AS missing_categories
"""

_MART_MONTHS = f"SELECT DISTINCT year({sql.leading_date('sale_date')}) AS y, month({sql.leading_date('sale_date')}) AS m FROM sale_records"
REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM sale_records) AS BIGINT) AS row_count, "
    "CAST(0 AS BIGINT) AS null_ids, CAST(0 AS BIGINT) AS duplicate_ids"
    for name in WAREHOUSE_TABLES + ["rpt_sales_product", "rpt_sales_customer", "rpt_sales_store", "rpt_sales_supplier",
                                    "rpt_product_quality"]
) + (
    f" UNION ALL SELECT 'rpt_sales_time', CAST((SELECT count(*) FROM ({_MART_MONTHS})) AS BIGINT), CAST(0 AS BIGINT), "
    "CAST(0 AS BIGINT)"
)

_CLEAN_EVENTS = "SELECT " + ", ".join(
    f"{sql.clean(c)} AS {c}" if c in TEXT_NAMES else c for c in STAGED_NAMES
) + " FROM sale_records"


def _first_seen_counts() -> str:
    keys = {
        "dim_category": ("pet_category, source_file", "pet_category IS NOT NULL"),
        "dim_pet": (
            "customer_pet_type, customer_pet_name, customer_pet_breed, source_file",
            "(customer_pet_type IS NOT NULL OR customer_pet_name IS NOT NULL OR customer_pet_breed IS NOT NULL)",
        ),
        "dim_customer": ("sale_customer_id, source_file", "sale_customer_id IS NOT NULL AND source_file IS NOT NULL"),
        "dim_product": ("sale_product_id, source_file", "sale_product_id IS NOT NULL AND source_file IS NOT NULL"),
        "dim_seller": ("sale_seller_id, source_file", "sale_seller_id IS NOT NULL AND source_file IS NOT NULL"),
        "dim_store": ("store_email, source_file", "store_email IS NOT NULL AND source_file IS NOT NULL"),
        "dim_supplier": ("supplier_email, source_file", "supplier_email IS NOT NULL AND source_file IS NOT NULL"),
    }
    sizes = ", ".join(
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT {k} FROM e WHERE {w})) AS BIGINT) AS {t}_rows"
        for t, (k, w) in keys.items()
    )
    return f"""
SELECT 'first_seen' AS mode, {sizes}, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
       CAST(count_if(sale_customer_id IS NULL OR source_file IS NULL) AS BIGINT) AS null_customer_keys,
       CAST(count_if(store_email IS NULL OR source_file IS NULL) AS BIGINT) AS null_store_keys,
       CAST(count_if(pet_category IS NULL) AS BIGINT) AS null_category_keys
FROM e
"""


_DIM_SQL = {
    "dim_category": _DISTINCT_CATEGORY, "dim_pet": _DISTINCT_PET, "dim_customer": _DISTINCT_CUSTOMER,
    "dim_product": _DISTINCT_PRODUCT, "dim_seller": _DISTINCT_SELLER, "dim_store": _DISTINCT_STORE,
    "dim_supplier": _DISTINCT_SUPPLIER,
}
MODE_RECONCILIATION_SQL = f"""
WITH {_BATCHED_ROWS}, f AS ({_DISTINCT_FACT_ROWS}), e AS ({_CLEAN_EVENTS})
SELECT 'distinct' AS mode,
       {', '.join(f"CAST((SELECT count(*) FROM ({q})) AS BIGINT) AS {t}_rows" for t, q in _DIM_SQL.items())},
       CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
       CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_customer_keys,
       CAST(count_if(store_id IS NULL) AS BIGINT) AS null_store_keys,
       CAST(count_if(category_id IS NULL) AS BIGINT) AS null_category_keys
FROM f
UNION ALL
SELECT 'per_row', {', '.join(f'CAST(count(*) AS BIGINT)' for _ in _DIM_SQL)}, CAST(count(*) AS BIGINT),
       CAST(sum(sale_total_price) AS DECIMAL(22,2)), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM sale_records
UNION ALL
{_first_seen_counts()}
"""
