"""Report marts over the staged rows, with products, customers, stores and suppliers merged across files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.jobs import sql_text as sql
from dimforge.plans import marts
from dimforge.session import read_table, work_path
from dimforge.sources.publish import publish_sorted


def sales_model(spark: SparkSession, folder: str) -> marts.SalesModel:
    """Every staged row as a fact, members merged by natural key across files."""
    return marts.merged_model(read_table(spark, folder, "sale_records"))


def _published(spark: SparkSession, mart: DataFrame, name: str, keys: list[str], target: str | None) -> DataFrame:
    target = target or work_path(spark, name)
    publish_sorted(mart, target, keys)
    return spark.read.parquet(target)


def rpt_sales_product(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Revenue, units and sales per product and pet category, ranked by units sold; top ten flagged.

    The mart replaces what is stored at ``target`` (a new folder by default), in product order.
    """
    mart = marts.sales_product(sales_model(spark, folder))
    return _published(spark, mart, "rpt_sales_product", ["product_source_id", "category"], target)


def rpt_sales_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, orders and average check per customer, with customers in the same country; ranked by spend."""
    return marts.sales_customer(sales_model(spark, folder))


def rpt_sales_time(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly totals with revenue change against the previous row and the row twelve earlier.

    The mart replaces what is stored at ``target`` (a new folder by default), in order of months.
    """
    mart = marts.sales_time(sales_model(spark, folder))
    return _published(spark, mart, "rpt_sales_time", ["sale_year", "sale_month"], target)


def rpt_sales_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store ranked, top five flagged, with city and country totals."""
    return marts.sales_store(sales_model(spark, folder))


def rpt_sales_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per supplier ranked, top five flagged, average product price over its sales, country totals."""
    return marts.sales_supplier(sales_model(spark, folder))


def seller_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and average sale per seller ranked by revenue, top ten flagged, with country totals."""
    return marts.sales_seller(sales_model(spark, folder))


def rpt_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Three rankings by rating and reviews with rank-one flags and the rating-to-units correlation."""
    return marts.product_quality(sales_model(spark, folder))


def revenue_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sales per category of the sold product."""
    return marts.revenue_by_product_category(sales_model(spark, folder))


def yearly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue, units and orders with growth against the previous calendar year."""
    return marts.yearly_trend(sales_model(spark, folder))


def calendar_month_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the previous calendar month and the same month a year earlier."""
    return marts.calendar_months(sales_model(spark, folder))


# Reference SQL (DuckDB) for the marts, written directly over sale_records.
_FACTS = (
    "(SELECT sale_product_id AS product_key, sale_customer_id AS customer_key, "
    f"{sql.clean('store_email')} AS store_key, {sql.clean('supplier_email')} AS supplier_key, "
    f"{sql.clean('pet_category')} AS category, sale_date, sale_quantity, sale_total_price FROM sale_records)"
)
_PRODUCTS = sql.first_row(
    "sale_product_id",
    f"{sql.clean('product_name')} AS product_name, product_rating, product_reviews, product_price, "
    f"{sql.clean('product_category')} AS product_category",
)

PRODUCT_SALES_SQL = f"""
WITH g AS (
  SELECT product_key, category, sum(sale_total_price) AS total_revenue,
         sum(sale_quantity) AS total_sales_quantity, count(*) AS sales_count
  FROM {_FACTS} f GROUP BY product_key, category
), j AS (
  SELECT g.*, p.product_name, CAST(p.product_rating AS DECIMAL(7,6)) AS avg_product_rating, p.product_reviews
  FROM g LEFT JOIN {_PRODUCTS} p ON g.product_key = p._key
), r AS (
  SELECT *, row_number() OVER (ORDER BY total_sales_quantity DESC NULLS LAST, total_revenue DESC NULLS LAST,
                                        product_key ASC NULLS FIRST, category ASC NULLS FIRST) AS rk
  FROM j
)
SELECT CAST(product_key AS BIGINT) AS product_source_id, product_name, category,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, CAST(total_sales_quantity AS BIGINT) AS total_sales_quantity,
       CAST(sales_count AS BIGINT) AS sales_count, avg_product_rating, product_reviews,
       CAST(rk AS INTEGER) AS product_rank_by_sales, CASE WHEN rk <= 10 THEN 1 ELSE 0 END AS is_top_10_product
FROM r
"""

_CUSTOMERS = sql.first_row(
    "sale_customer_id",
    f"{sql.clean('customer_first_name')} AS customer_first_name, {sql.clean('customer_last_name')} AS customer_last_name, "
    f"{sql.clean('customer_country')} AS customer_country",
)

CUSTOMER_SALES_SQL = f"""
WITH c AS (SELECT * FROM {_CUSTOMERS}),
g AS (
  SELECT customer_key, sum(sale_total_price) AS total, count(*) AS n, avg(sale_total_price) AS avg_check
  FROM {_FACTS} f GROUP BY customer_key
), per_country AS (
  SELECT customer_country, count(*) AS k FROM c WHERE customer_country IS NOT NULL GROUP BY customer_country
), j AS (
  SELECT g.*, c.customer_first_name, c.customer_last_name, c.customer_country, pc.k
  FROM g LEFT JOIN c ON g.customer_key = c._key LEFT JOIN per_country pc ON c.customer_country = pc.customer_country
), r AS (
  SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, customer_key ASC NULLS FIRST) AS rk FROM j
)
SELECT CAST(customer_key AS BIGINT) AS customer_source_id, customer_first_name, customer_last_name, customer_country,
       CAST(total AS DECIMAL(22,2)) AS total_purchase_amount, CAST(n AS BIGINT) AS orders_count,
       CAST(avg_check AS DECIMAL(16,6)) AS avg_check, CAST(k AS BIGINT) AS customers_in_country,
       CAST(rk AS INTEGER) AS customer_rank_by_revenue, CASE WHEN rk <= 10 THEN 1 ELSE 0 END AS is_top_10_customer
FROM r
"""

_MONTHS = f"""
  SELECT CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month,
         sum(sale_total_price) AS rev, sum(sale_quantity) AS units, count(*) AS n, avg(sale_total_price) AS avg_sale
  FROM (SELECT {sql.leading_date('sale_date')} AS d, sale_quantity, sale_total_price FROM sale_records)
  GROUP BY 1, 2
"""

MONTHLY_SALES_SQL = f"""
WITH m AS ({_MONTHS}), w AS (
  SELECT *, lag(rev, 1) OVER o AS p1, lag(rev, 12) OVER o AS p12 FROM m
  WINDOW o AS (ORDER BY sale_year ASC NULLS FIRST, sale_month ASC NULLS FIRST)
)
SELECT sale_year, sale_month, CAST(rev AS DECIMAL(22,2)) AS monthly_revenue, CAST(units AS BIGINT) AS monthly_sales_quantity,
       CAST(n AS BIGINT) AS orders_count, CAST(avg_sale AS DECIMAL(16,6)) AS avg_order_size,
       CAST(coalesce(p1, 0) AS DECIMAL(22,2)) AS prev_month_revenue,
       CAST(coalesce(p12, 0) AS DECIMAL(22,2)) AS prev_year_same_month_revenue,
       CAST(coalesce(rev - p1, 0) AS DECIMAL(23,2)) AS revenue_delta_vs_prev_month,
       CAST(coalesce(rev - p12, 0) AS DECIMAL(23,2)) AS revenue_delta_vs_prev_year
FROM w
"""

_STORES = sql.first_row(
    sql.clean("store_email"),
    f"{sql.clean('store_name')} AS store_name, {sql.clean('store_city')} AS store_city, "
    f"{sql.clean('store_country')} AS store_country",
)

STORE_SALES_SQL = f"""
WITH g AS (
  SELECT store_key, sum(sale_total_price) AS total, count(*) AS n, avg(sale_total_price) AS avg_check
  FROM {_FACTS} f GROUP BY store_key
), j AS (
  SELECT g.*, s.store_name, s.store_city, s.store_country FROM g LEFT JOIN {_STORES} s ON g.store_key = s._key
), r AS (
  SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, store_key ASC NULLS FIRST) AS rk,
         sum(total) OVER (PARTITION BY store_city) AS city_total,
         sum(total) OVER (PARTITION BY store_country) AS country_total
  FROM j
)
SELECT store_key AS store_email, store_name, store_city, store_country, CAST(total AS DECIMAL(22,2)) AS total_revenue,
       CAST(n AS BIGINT) AS orders_count, CAST(avg_check AS DECIMAL(16,6)) AS avg_check,
       CAST(rk AS INTEGER) AS store_rank_by_revenue, CASE WHEN rk <= 5 THEN 1 ELSE 0 END AS is_top_5_store,
       CAST(city_total AS DECIMAL(32,2)) AS city_total_revenue, CAST(country_total AS DECIMAL(32,2)) AS country_total_revenue
FROM r
"""

_SUPPLIERS = sql.first_row(
    sql.clean("supplier_email"),
    f"{sql.clean('supplier_name')} AS supplier_name, {sql.clean('supplier_country')} AS supplier_country",
)

SUPPLIER_SALES_SQL = f"""
WITH fp AS (
  SELECT f.supplier_key, f.sale_total_price, p.product_price
  FROM {_FACTS} f LEFT JOIN {_PRODUCTS} p ON f.product_key = p._key
), g AS (
  SELECT supplier_key, sum(sale_total_price) AS total, count(*) AS n, avg(product_price) AS avg_price
  FROM fp GROUP BY supplier_key
), j AS (
  SELECT g.*, s.supplier_name, s.supplier_country FROM g LEFT JOIN {_SUPPLIERS} s ON g.supplier_key = s._key
), r AS (
  SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, supplier_key ASC NULLS FIRST) AS rk,
         sum(total) OVER (PARTITION BY supplier_country) AS country_total
  FROM j
)
SELECT supplier_key AS supplier_email, supplier_name, supplier_country, CAST(total AS DECIMAL(22,2)) AS total_revenue,
       CAST(n AS BIGINT) AS orders_count, CAST(avg_price AS DECIMAL(14,6)) AS avg_product_price,
       CAST(rk AS INTEGER) AS supplier_rank_by_revenue, CASE WHEN rk <= 5 THEN 1 ELSE 0 END AS is_top_5_supplier,
       CAST(country_total AS DECIMAL(32,2)) AS country_total_revenue
FROM r
"""

PRODUCT_QUALITY_SQL = f"""
WITH g AS (
  SELECT product_key, sum(sale_quantity) AS units, sum(sale_total_price) AS total FROM {_FACTS} f GROUP BY product_key
), j AS (
  SELECT g.*, p.product_name, CAST(p.product_rating AS DECIMAL(7,6)) AS rating, p.product_reviews AS reviews
  FROM g LEFT JOIN {_PRODUCTS} p ON g.product_key = p._key
), c AS (
  SELECT CASE WHEN count(*) >= 2 AND var_pop(CAST(rating AS DOUBLE)) > 0 AND var_pop(CAST(units AS DOUBLE)) > 0
              THEN corr(CAST(rating AS DOUBLE), CAST(units AS DOUBLE)) END AS k
  FROM j WHERE rating IS NOT NULL AND units IS NOT NULL
), r AS (
  SELECT *,
    row_number() OVER (ORDER BY rating DESC NULLS LAST, reviews DESC NULLS LAST, product_key ASC NULLS FIRST) AS hi,
    row_number() OVER (ORDER BY rating ASC NULLS FIRST, reviews DESC NULLS LAST, product_key ASC NULLS FIRST) AS lo,
    row_number() OVER (ORDER BY reviews DESC NULLS LAST, product_key ASC NULLS FIRST) AS rv
  FROM j
)
SELECT CAST(product_key AS BIGINT) AS product_source_id, product_name, CAST(units AS BIGINT) AS total_sales_quantity,
       CAST(total AS DECIMAL(22,2)) AS total_revenue, rating AS avg_product_rating, reviews AS product_reviews,
       CAST(hi AS INTEGER) AS highest_rating_rank, CAST(lo AS INTEGER) AS lowest_rating_rank,
       CAST(rv AS INTEGER) AS reviews_rank, CASE WHEN hi = 1 THEN 1 ELSE 0 END AS is_highest_rated_product,
       CASE WHEN lo = 1 THEN 1 ELSE 0 END AS is_lowest_rated_product, CASE WHEN rv = 1 THEN 1 ELSE 0 END AS is_most_reviewed_product,
       (SELECT k FROM c) AS rating_sales_correlation
FROM r
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.product_category, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_sales_quantity, CAST(count(*) AS BIGINT) AS orders_count
FROM {_FACTS} f LEFT JOIN {_PRODUCTS} p ON f.product_key = p._key
GROUP BY p.product_category
"""

YEARLY_TREND_SQL = f"""
WITH y AS (
  SELECT CAST(year(d) AS INTEGER) AS sale_year, sum(sale_total_price) AS rev, sum(sale_quantity) AS units, count(*) AS n
  FROM (SELECT {sql.leading_date('sale_date')} AS d, sale_quantity, sale_total_price FROM sale_records) GROUP BY 1
)
SELECT a.sale_year, CAST(a.rev AS DECIMAL(22,2)) AS yearly_revenue, CAST(a.units AS BIGINT) AS yearly_sales_quantity,
       CAST(a.n AS BIGINT) AS orders_count, CAST(b.rev AS DECIMAL(22,2)) AS prev_year_revenue,
       CASE WHEN b.rev IS NULL OR b.rev = 0 OR a.rev IS NULL THEN NULL
            ELSE CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) END AS revenue_growth
FROM y a LEFT JOIN y b ON b.sale_year = a.sale_year - 1
"""

CALENDAR_MONTHS_SQL = f"""
WITH m AS (
  SELECT sale_year, sale_month, rev, sale_year * 12 + sale_month - 1 AS idx FROM ({_MONTHS}) WHERE sale_year IS NOT NULL
)
SELECT a.sale_year, a.sale_month, CAST(a.rev AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(coalesce(b.rev, 0) AS DECIMAL(22,2)) AS prev_month_revenue,
       CAST(coalesce(c.rev, 0) AS DECIMAL(22,2)) AS prev_year_same_month_revenue,
       CAST(coalesce(a.rev - coalesce(b.rev, 0), 0) AS DECIMAL(23,2)) AS revenue_delta_vs_prev_month,
       CAST(coalesce(a.rev - coalesce(c.rev, 0), 0) AS DECIMAL(23,2)) AS revenue_delta_vs_prev_year
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1 LEFT JOIN m c ON c.idx = a.idx - 12
"""

_SELLERS = sql.first_row(
    "sale_seller_id",
    f"{sql.clean('seller_first_name')} AS seller_first_name, {sql.clean('seller_last_name')} AS seller_last_name, "
    f"{sql.clean('seller_country')} AS seller_country",
)

SELLER_SALES_SQL = f"""
WITH g AS (
  SELECT sale_seller_id AS seller_key, sum(sale_total_price) AS total, count(*) AS n, avg(sale_total_price) AS avg_check
  FROM sale_records GROUP BY sale_seller_id
), j AS (
  SELECT g.*, s.seller_first_name, s.seller_last_name, s.seller_country FROM g LEFT JOIN {_SELLERS} s ON g.seller_key = s._key
), r AS (
  SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, seller_key ASC NULLS FIRST) AS rk,
         sum(total) OVER (PARTITION BY seller_country) AS country_total
  FROM j
)
SELECT CAST(seller_key AS BIGINT) AS seller_source_id, seller_first_name, seller_last_name, seller_country,
       CAST(total AS DECIMAL(22,2)) AS total_revenue, CAST(n AS BIGINT) AS orders_count,
       CAST(avg_check AS DECIMAL(16,6)) AS avg_check, CAST(rk AS INTEGER) AS seller_rank_by_revenue,
       CASE WHEN rk <= 10 THEN 1 ELSE 0 END AS is_top_10_seller, CAST(country_total AS DECIMAL(32,2)) AS country_total_revenue
FROM r
"""
