"""Jobs that summarise the staged sales, for dashboards and for finding sales that should not have happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.jobs import sql_text as sql
from dimforge.plans import sales
from dimforge.session import read_table


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products classed by what they earn: A for the few that bring 80% of revenue, B up to 95%, C for the rest."""
    return sales.abc_classes(read_table(spark, folder, "sale_records"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All subtotals by year, product category, customer country and store country in one table."""
    return sales.sales_cube(read_table(spark, folder, "sale_records"))


def pet_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer pet type and pet category."""
    return sales.pet_category_mix(read_table(spark, folder, "sale_records"))


def expired_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, sales of products past their expiry date or not yet released."""
    return sales.expired_sales(read_table(spark, folder, "sale_records"))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back in the months after their first purchase."""
    return sales.retention_cohorts(read_table(spark, folder, "sale_records"))


# Reference SQL (DuckDB), written directly over sale_records.
_CUSTOMERS, _ORDERS = "count(DISTINCT sale_customer_id) AS customers_count", "count(*) AS orders_count"
_SUMS = """CAST(sum(sale_quantity) AS BIGINT) AS total_sales_quantity, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue"""

ABC_CLASSES_SQL = """
WITH products AS (
  SELECT sale_product_id, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue
  FROM sale_records WHERE sale_product_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, sale_product_id) AS revenue_rank,
         (SELECT sum(total_revenue) FROM products WHERE total_revenue > 0) AS total FROM products),
summed AS (
  SELECT *, coalesce(sum(total_revenue) OVER (ORDER BY revenue_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM ranked)
SELECT sale_product_id, total_revenue, revenue_rank,
       CASE WHEN total_revenue > 0 THEN CAST(earlier + total_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total_revenue > 0 AND 100 * earlier < 80 * total THEN 'A' WHEN total_revenue > 0 AND 100 * earlier < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM summed
"""

_CUBE = ["sale_year", "product_category", "customer_country", "store_country"]
SALES_CUBE_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE)}) AS grouped_by, {', '.join(_CUBE)}, {_ORDERS}, {_CUSTOMERS}, {_SUMS}
FROM (SELECT CAST(year({sql.leading_date('sale_date')}) AS INTEGER) AS sale_year, {', '.join(f'{sql.clean(c)} AS {c}' for c in _CUBE[1:])},
             sale_customer_id, sale_quantity, sale_total_price FROM sale_records)
GROUP BY CUBE ({', '.join(_CUBE)})
"""

PET_CATEGORY_MIX_SQL = f"""
SELECT *, orders_count / sum(orders_count) OVER (PARTITION BY pet_type) AS order_share
FROM (SELECT {sql.clean('customer_pet_type')} AS pet_type, {sql.clean('pet_category')} AS pet_category, {_CUSTOMERS}, {_ORDERS}, {_SUMS}
      FROM sale_records GROUP BY 1, 2)
"""

EXPIRED_SALES_SQL = f"""
WITH dated AS (
  SELECT {sql.clean('store_email')} AS store_email, sale_total_price AS paid, {sql.guarded_date('sale_date')} AS sold,
         {sql.guarded_date('product_expiry_date')} AS expiry, {sql.guarded_date('product_release_date')} AS release FROM sale_records)
SELECT store_email, count(*) AS orders_count,
       count(*) FILTER (sold > expiry) AS expired_orders, CAST(coalesce(sum(paid) FILTER (sold > expiry), 0) AS DECIMAL(22,2)) AS expired_revenue,
       count(*) FILTER (sold < release) AS unreleased_orders, CAST(coalesce(sum(paid) FILTER (sold < release), 0) AS DECIMAL(22,2)) AS unreleased_revenue
FROM dated GROUP BY ALL
"""

RETENTION_COHORTS_SQL = f"""
WITH bought AS (
  SELECT sale_customer_id AS customer, date_trunc('month', {sql.guarded_date('sale_date')}) AS month, sale_total_price FROM sale_records
  WHERE sale_customer_id IS NOT NULL AND {sql.guarded_date('sale_date')} IS NOT NULL),
firsts AS (SELECT customer, min(month) AS cohort_month FROM bought GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / cohort_customers AS retention_share,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue
FROM bought JOIN firsts USING (customer) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""
