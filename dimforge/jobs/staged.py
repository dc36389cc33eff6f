"""Jobs over staged sale rows: cleansing, dates, ids, keys, profiles, encoding and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null
from dimforge.jobs import sql_text as sql
from dimforge.operators.aggregates import pearson
from dimforge.operators.tokens import token_frequency, token_pairs
from dimforge.plans import checks, distinct, staging
from dimforge.plans.audits import customer_version_conflicts as version_conflicts
from dimforge.plans.audits import late_loads
from dimforge.plans.marts import first_rows
from dimforge.schema import EXPORT_NAMES, INT32_ID_COLUMNS, STAGED_NAMES, TEXT_COLUMNS, text_limit
from dimforge.session import read_table, work_path
from dimforge.sources.messages import encode_messages
from dimforge.sources.publish import publish_messages, publish_sorted


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records")


def trim_wide_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row with U+0020 stripped from the edges of each text column; NULL and '' kept apart."""
    return staging.trim_text(staged_rows(spark, folder))


def blank_to_null_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row cleansed like the feed: control and space edges stripped, blank text NULL."""
    return staging.blank_text_to_null(staged_rows(spark, folder))


def guarded_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The three text dates of each staged row, parsed only when exactly M/d/yyyy and a real day."""
    return staging.parsed_dates(staged_rows(spark, folder))


def sale_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale year and month of each staged row from the leading M/d/yyyy date of its sale date."""
    return staging.calendar_parts(staged_rows(spark, folder))


def customer_countries(staged: DataFrame) -> DataFrame:
    """One row per source customer id with the cleansed country of its first row."""
    return first_rows(staged, F.col("sale_customer_id"), {"customer_country": blank_to_null("customer_country")}, "customer_key")


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per country, each customer counted once under the country of its first row."""
    return customer_countries(staged_rows(spark, folder)).groupBy("customer_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers_in_country")
    )


# Relative standard deviation of the distinct-count sketch: 1% keeps 95% of
# estimates well within 5% of the exact count.
APPROX_RSD = 0.01


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer ids per shown country, with a HyperLogLog++ sketch merged map-side."""
    staged = staged_rows(spark, folder)
    return staged.groupBy(blank_to_null("customer_country").alias("customer_country")).agg(
        F.approx_count_distinct("sale_customer_id", APPROX_RSD).cast("bigint").alias("approx_customers")
    )


def product_rating_and_units(staged: DataFrame) -> DataFrame:
    """Per source product id: the rating of its first row and the units of all its rows."""
    ratings = first_rows(staged, F.col("sale_product_id"), {"product_rating": F.col("product_rating")}, "product_key")
    units = staged.where(F.col("sale_product_id").isNotNull()).groupBy(F.col("sale_product_id").alias("product_key")).agg(
        F.sum("sale_quantity").alias("units")
    )
    return ratings.join(units, "product_key")


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of product rating with units sold, one observation per product; NULL when undefined."""
    per_product = product_rating_and_units(staged_rows(spark, folder))
    return per_product.agg(pearson("product_rating", "units").alias("rating_sales_correlation"))


def product_name_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased product-name word, stop words dropped."""
    return token_frequency(staged_rows(spark, folder), "product_name")


def product_name_token_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product names containing each pair of different words: the edge list of a word graph."""
    return token_pairs(staged_rows(spark, folder), "product_name")


def customer_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Source customer ids with several attribute versions in one file."""
    return version_conflicts(staged_rows(spark, folder))


def load_batch_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One batch per load of a file; writes the registry and the staged rows stamped with their batch id."""
    staged = staged_rows(spark, folder)
    batches = distinct.load_batches(staged)
    out = work_path(spark, "load_batches")
    batches.write.mode("overwrite").parquet(f"{out}/registry")
    registry = spark.read.parquet(f"{out}/registry")
    distinct.stamp_batches(staged, registry.drop("row_count")).withColumnRenamed("batch_id", "load_batch_id").write.mode(
        "overwrite"
    ).parquet(f"{out}/staged")
    return registry


def source_row_uid(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 0-based row id in (source_file, loaded_at, id) order that does not depend on partitioning."""
    return staging.row_uids(staged_rows(spark, folder))


def surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for product keys not yet stored, continuing after the last stored id."""
    return staging.new_product_keys(staged_rows(spark, folder), read_table(spark, folder, "product_members"))


def key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Make the staged row id a primary key, re-keying duplicates and NULLs after the largest id."""
    return staging.repair_keys(staged_rows(spark, folder))


def exact_duplicate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with exact repeats removed (all 52 columns, NULLs equal)."""
    return staging.distinct_rows(staged_rows(spark, folder))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated ids of the staged rows and of the stored product and store members."""
    return checks.primary_key_check(
        {name: read_table(spark, folder, name) for name in ["sale_records", "product_members", "store_members"]}
    )


def schema_conformance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: values longer than declared and ids outside the 32-bit range."""
    return checks.schema_conformance(staged_rows(spark, folder))


def late_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Loads whose sales are older than sales of files loaded before them."""
    return late_loads(staged_rows(spark, folder))


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row as a keyed JSON message of strings plus its file name."""
    return encode_messages(staged_rows(spark, folder))


def report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored store members as a report table in id order, replacing any earlier version."""
    target = work_path(spark, "report_store_members")
    publish_sorted(read_table(spark, folder, "store_members"), target, ["id"])
    return spark.read.parquet(target)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the staged rows and publish them to a topic stand-in folder; returns what was published."""
    target = work_path(spark, "topic_sale_messages")
    publish_messages(encode_messages(staged_rows(spark, folder)), folder=target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB) for the staged-row jobs, written directly over the input tables.
TRIMMED_TEXT_SQL = "SELECT " + ", ".join(
    f"{sql.trim(c)} AS {c}" if c in TEXT_COLUMNS else c for c in STAGED_NAMES
) + " FROM sale_records"

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"{sql.clean(c)} AS {c}" if c in TEXT_COLUMNS else c for c in STAGED_NAMES
) + " FROM sale_records"

GUARDED_DATES_SQL = (
    "SELECT source_file, loaded_at, id, "
    + ", ".join(f"{sql.guarded_date(c)} AS {c}" for c in ["sale_date", "product_release_date", "product_expiry_date"])
    + " FROM sale_records"
)

CALENDAR_PARTS_SQL = f"""
SELECT source_file, loaded_at, id, CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month
FROM (SELECT *, {sql.leading_date('sale_date')} AS d FROM sale_records)
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT customer_country, CAST(count(*) AS BIGINT) AS customers_in_country
FROM {sql.first_row('sale_customer_id', sql.clean('customer_country') + ' AS customer_country')}
GROUP BY customer_country
"""

RATING_CORRELATION_SQL = f"""
WITH p AS (
  SELECT r.product_rating AS rating, u.units
  FROM {sql.first_row('sale_product_id', 'product_rating')} r
  JOIN (SELECT sale_product_id, sum(sale_quantity) AS units FROM sale_records
        WHERE sale_product_id IS NOT NULL GROUP BY 1) u ON r._key = u.sale_product_id
  WHERE r.product_rating IS NOT NULL AND u.units IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND var_pop(CAST(rating AS DOUBLE)) > 0 AND var_pop(CAST(units AS DOUBLE)) > 0
            THEN corr(CAST(rating AS DOUBLE), CAST(units AS DOUBLE)) END AS rating_sales_correlation
FROM p
"""

TOKEN_FREQUENCY_SQL = """
SELECT t AS token, CAST(count(*) AS BIGINT) AS freq
FROM (SELECT unnest(string_split(lower(product_name), ' ')) AS t FROM sale_records WHERE product_name IS NOT NULL)
WHERE t <> '' AND t NOT IN ('id', 'name', 'date')
GROUP BY t
"""

TOKEN_PAIRS_SQL = """
WITH rows_ AS (SELECT row_number() OVER () AS rid, lower(product_name) AS name FROM sale_records WHERE product_name IS NOT NULL),
toks AS (
  SELECT DISTINCT rid, t FROM (SELECT rid, unnest(string_split(name, ' ')) AS t FROM rows_)
  WHERE t <> '' AND t NOT IN ('id', 'name', 'date')
)
SELECT a.t AS token_a, b.t AS token_b, CAST(count(*) AS BIGINT) AS weight
FROM toks a JOIN toks b ON a.rid = b.rid AND a.t < b.t
GROUP BY a.t, b.t
"""

VERSION_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT source_file, sale_customer_id, {sql.trim('customer_first_name')} AS a, {sql.trim('customer_last_name')} AS b,
         {sql.trim('customer_email')} AS c, {sql.trim('customer_country')} AS d, {sql.trim('customer_postal_code')} AS e,
         customer_age AS f, count(*) AS n
  FROM sale_records WHERE sale_customer_id IS NOT NULL GROUP BY ALL
)
SELECT source_file, sale_customer_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY source_file, sale_customer_id HAVING count(*) >= 2
"""

LOAD_BATCHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, loaded_at) AS BIGINT) AS batch_id, source_file, loaded_at,
       CAST(n AS BIGINT) AS row_count
FROM (SELECT source_file, loaded_at, count(*) AS n FROM sale_records GROUP BY 1, 2)
"""

ROW_UIDS_SQL = """
SELECT source_file, loaded_at, id,
       CAST(row_number() OVER (ORDER BY source_file, loaded_at, id NULLS FIRST) - 1 AS BIGINT) AS source_row_uid
FROM sale_records
"""

NEW_PRODUCT_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT source_file, sale_product_id AS source_id FROM sale_records WHERE sale_product_id IS NOT NULL
  EXCEPT SELECT source_file, source_id FROM product_members
)
SELECT source_file, source_id,
       CAST((SELECT coalesce(max(id), 0) FROM product_members)
            + row_number() OVER (ORDER BY source_file, source_id) AS BIGINT) AS id
FROM k
"""

REPAIRED_KEYS_SQL = """
WITH r AS (
  SELECT source_file, loaded_at, id,
         CASE WHEN id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY source_file, loaded_at) = 1
              THEN 1 ELSE 0 END AS keeps
  FROM sale_records
)
SELECT source_file, loaded_at, id AS old_id, id FROM r WHERE keeps = 1
UNION ALL
SELECT source_file, loaded_at, id AS old_id,
       CAST((SELECT coalesce(max(id), 0) FROM sale_records)
            + row_number() OVER (ORDER BY source_file, loaded_at, id NULLS FIRST) AS BIGINT) AS id
FROM r WHERE keeps = 0
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM sale_records"

_KEY_CHECK = """
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(id) AS BIGINT) AS null_ids,
       CAST((SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT)
         AS duplicate_ids
FROM {t}
"""
PRIMARY_KEYS_SQL = "SELECT *, null_ids = 0 AND duplicate_ids = 0 AS ok FROM (" + " UNION ALL ".join(
    _KEY_CHECK.format(t=t) for t in ["sale_records", "product_members", "store_members"]
) + ")"


def _conformance_row(name: str) -> str:
    limit = text_limit(name)
    long = f"count_if(length({name}) > {limit})" if limit is not None else "count_if(FALSE)"
    wide = f"count_if({name} < -2147483648 OR {name} > 2147483647)" if name in INT32_ID_COLUMNS else "count_if(FALSE)"
    return f"SELECT '{name}' AS column_name, CAST({long} AS BIGINT) AS too_long, CAST({wide} AS BIGINT) AS out_of_range FROM sale_records"


SCHEMA_CONFORMANCE_SQL = " UNION ALL ".join(_conformance_row(n) for n in EXPORT_NAMES)

LATE_LOADS_SQL = f"""
WITH l AS (
  SELECT source_file, loaded_at, max({sql.guarded_date('sale_date')}) AS newest_sale
  FROM sale_records GROUP BY source_file, loaded_at
), p AS (
  SELECT a.source_file, a.loaded_at, a.newest_sale, (SELECT max(b.newest_sale) FROM l b WHERE b.loaded_at < a.loaded_at) AS prior
  FROM l a WHERE a.newest_sale IS NOT NULL
)
SELECT source_file, loaded_at, newest_sale, prior AS prior_newest_sale FROM p WHERE prior > newest_sale
"""

STORED_STORES_SQL = "SELECT * FROM store_members"
