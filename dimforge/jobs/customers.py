"""Jobs about customers: what they buy together, how valuable they are, and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.jobs import sql_text as sql
from dimforge.plans import customers, repurchase
from dimforge.schema import CUSTOMER_ATTRS, TEXT_COLUMNS
from dimforge.session import read_table, stored


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten other products that most of its customers also bought."""
    return customers.also_bought(read_table(spark, folder, "sale_records"))


def customer_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with one row per period in which a customer's attributes stayed the same."""
    return customers.customer_history(read_table(spark, folder, "sale_records"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with scores from 1 to 5 for how recently, how often and for how much they bought."""
    return customers.customer_segments(read_table(spark, folder, "sale_records"))


def inactive_customer_erasure(spark: SparkSession, folder: str, before: str = "2023-01-01") -> DataFrame:
    """The staging table without personal data of customers who have bought nothing since ``before``, as a new stored table.

    The table that it replaces isn't removed here: whoever owns it does so once the new one is in its
    place, and the personal data is gone only then.
    """
    return stored(customers.without_inactive_customers(read_table(spark, folder, "sale_records"), before), "staging-without-inactive")


def repurchase_prediction(spark: SparkSession, folder: str, day: str = "2024-07-01") -> DataFrame:
    """How likely each customer is to buy again in the half-year from ``day`` on, learnt from the sales before it."""
    return repurchase.buy_probabilities(read_table(spark, folder, "sale_records"), day)


# Reference SQL (DuckDB), written directly over sale_records.
ALSO_BOUGHT_SQL = """
WITH bought AS (SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p FROM sale_records
                WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL),
buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT x.p, y.p AS other, count(*) AS common FROM bought x JOIN bought y ON x.c = y.c AND x.p <> y.p GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY common DESC, other) AS rank FROM pairs)
SELECT p AS sale_product_id, CAST(rank AS INTEGER) AS also_bought_rank, other AS also_bought_product_id,
       common AS common_customers, common / n AS customer_share
FROM ranked JOIN buyers USING (p) WHERE rank <= 10
"""

_ATTRS = ", ".join(CUSTOMER_ATTRS)
_CLEANSED = ", ".join(f"{sql.clean(c)} AS {c}" if c in TEXT_COLUMNS else c for c in CUSTOMER_ATTRS)
_SMALLEST = ", ".join(f"{c} NULLS FIRST" for c in CUSTOMER_ATTRS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CUSTOMER_ATTRS)
CUSTOMER_HISTORY_SQL = f"""
WITH counted AS (
  SELECT sale_customer_id, loaded_at, {_ATTRS}, count(*) AS n
  FROM (SELECT sale_customer_id, loaded_at, {_CLEANSED} FROM sale_records WHERE sale_customer_id IS NOT NULL) GROUP BY ALL),
states AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY sale_customer_id, loaded_at ORDER BY n DESC, {_SMALLEST}) = 1),
marked AS (
  SELECT *, lag(loaded_at) OVER w IS NULL OR {_CHANGED} AS opens
  FROM states WINDOW w AS (PARTITION BY sale_customer_id ORDER BY loaded_at))
SELECT sale_customer_id, CAST(row_number() OVER p AS INTEGER) AS version_no, {_ATTRS}, loaded_at AS valid_from,
       lead(loaded_at) OVER p AS valid_to, CAST(lead(loaded_at) OVER p IS NULL AS INTEGER) AS is_current
FROM marked WHERE opens WINDOW p AS (PARTITION BY sale_customer_id ORDER BY loaded_at)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT sale_customer_id, max({sql.guarded_date('sale_date')}) AS last_sale_date, count(*) AS orders_count,
         CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_purchase_amount
  FROM sale_records WHERE sale_customer_id IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY total_purchase_amount NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
  FROM customers)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM scored
"""

_ERASED = ", ".join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in customers.PERSONAL_DATA)
ERASURE_SQL = f"""
WITH dated AS (SELECT *, {sql.guarded_date('sale_date')} AS day FROM sale_records),
marked AS (
  SELECT * EXCLUDE (day), coalesce(CASE WHEN sale_customer_id IS NULL THEN day ELSE max(day) OVER (PARTITION BY sale_customer_id) END < DATE '2023-01-01', false) AS erased
  FROM dated)
SELECT {sql.STAGED_COLUMNS} FROM (SELECT * REPLACE ({_ERASED}) FROM marked)
"""
