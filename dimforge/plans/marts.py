"""Report marts over a sales model: products, customers, time, stores, suppliers, quality.

A ``SalesModel`` is a fact table with one key per entity plus the member
attributes the marts need. It can come from staged rows with members merged
by natural key across files (``merged_model``) or from a stored warehouse
(``warehouse_model``). Every mart aggregates facts by key first and only then
joins member attributes, so joins run on one row per group. Rankings over
groups use the distributed dense numbering; only the calendar-month series,
whose length is bounded, uses an unpartitioned window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null, leading_date
from dimforge.operators.aggregates import pearson
from dimforge.operators.numbering import ascending, dense_ids_per_group, descending, global_rank
from dimforge.operators.windows import attach_group_total, lag_deltas, top_n_flag

STAGED_FIRST = ["loaded_at", "source_file", "id"]


@dataclass(frozen=True)
class SalesModel:
    """Facts and members for the marts.

    facts: product_key, customer_key, seller_key, store_key, supplier_key, category, sale_date, sale_quantity,
        sale_total_price
    products: product_key, product_name, product_rating, product_reviews, product_price, product_category
    customers: customer_key, customer_first_name, customer_last_name, customer_country
    stores: store_key, store_name, store_city, store_country
    suppliers: supplier_key, supplier_name, supplier_country
    sellers: seller_key, seller_first_name, seller_last_name, seller_country
    """

    facts: DataFrame
    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    suppliers: DataFrame
    sellers: DataFrame


def first_rows(staged: DataFrame, key: Column, attrs: dict[str, Column], key_name: str) -> DataFrame:
    """One row per non-null key with ``attrs`` of its first staged row in (loaded_at, source_file, id) order."""
    position = F.struct(*[F.col(c) for c in STAGED_FIRST])
    rows = staged.select(key.alias(key_name), position.alias("_pos"), *[v.alias(k) for k, v in attrs.items()])
    grouped = rows.where(F.col(key_name).isNotNull()).groupBy(key_name).agg(
        F.min_by(F.struct(*[F.col(k) for k in attrs]), F.col("_pos")).alias("_a")
    )
    return grouped.select(key_name, *[F.col(f"_a.{k}").alias(k) for k in attrs])


def merged_model(staged: DataFrame) -> SalesModel:
    """Every staged row is a fact; members are merged by natural key across files.

    Products and customers are keyed by source id, stores and suppliers by
    e-mail; each takes its attributes from its first row in (loaded_at,
    source_file, id) order. Text is stripped of edge characters up to U+0020
    and blank text is NULL.
    """
    facts = staged.select(
        F.col("sale_product_id").alias("product_key"),
        F.col("sale_customer_id").alias("customer_key"),
        F.col("sale_seller_id").alias("seller_key"),
        blank_to_null("store_email").alias("store_key"),
        blank_to_null("supplier_email").alias("supplier_key"),
        blank_to_null("pet_category").alias("category"),
        "sale_date", "sale_quantity", "sale_total_price",
    )
    products = first_rows(
        staged, F.col("sale_product_id"),
        {
            "product_name": blank_to_null("product_name"),
            "product_rating": F.col("product_rating"),
            "product_reviews": F.col("product_reviews"),
            "product_price": F.col("product_price"),
            "product_category": blank_to_null("product_category"),
        },
        "product_key",
    )
    customers = first_rows(
        staged, F.col("sale_customer_id"),
        {
            "customer_first_name": blank_to_null("customer_first_name"),
            "customer_last_name": blank_to_null("customer_last_name"),
            "customer_country": blank_to_null("customer_country"),
        },
        "customer_key",
    )
    stores = first_rows(
        staged, blank_to_null("store_email"),
        {
            "store_name": blank_to_null("store_name"),
            "store_city": blank_to_null("store_city"),
            "store_country": blank_to_null("store_country"),
        },
        "store_key",
    )
    suppliers = first_rows(
        staged, blank_to_null("supplier_email"),
        {"supplier_name": blank_to_null("supplier_name"), "supplier_country": blank_to_null("supplier_country")},
        "supplier_key",
    )
    sellers = first_rows(
        staged, F.col("sale_seller_id"),
        {
            "seller_first_name": blank_to_null("seller_first_name"),
            "seller_last_name": blank_to_null("seller_last_name"),
            "seller_country": blank_to_null("seller_country"),
        },
        "seller_key",
    )
    return SalesModel(facts, products, customers, stores, suppliers, sellers)


def warehouse_model(tables: dict[str, DataFrame]) -> SalesModel:
    """A stored snowflake as a sales model: keys are surrogate ids, the category comes from its dimension.

    Dimensions may have a member for every sale. They look small on disk, so Spark is told to join
    them by sorting, not to gather them in the driver and copy them to every task.
    """
    tables = {name: table.hint("merge") if name.startswith("dim_") else table for name, table in tables.items()}
    categories = tables["dim_category"].select(F.col("id").alias("_cid"), "category")
    facts = tables["fact_sale"].join(categories, F.col("category_id") == F.col("_cid"), "left").select(
        F.col("product_id").alias("product_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("seller_id").alias("seller_key"),
        F.col("store_id").alias("store_key"),
        F.col("supplier_id").alias("supplier_key"),
        "category", "sale_date", "sale_quantity", "sale_total_price",
    )
    products = tables["dim_product"].select(
        F.col("id").alias("product_key"), "product_name", "product_rating", "product_reviews", "product_price",
        "product_category",
    )
    customers = tables["dim_customer"].select(
        F.col("id").alias("customer_key"), "customer_first_name", "customer_last_name", "customer_country"
    )
    stores = tables["dim_store"].select(F.col("id").alias("store_key"), "store_name", "store_city", "store_country")
    suppliers = tables["dim_supplier"].select(F.col("id").alias("supplier_key"), "supplier_name", "supplier_country")
    sellers = tables["dim_seller"].select(
        F.col("id").alias("seller_key"), "seller_first_name", "seller_last_name", "seller_country"
    )
    return SalesModel(facts, products, customers, stores, suppliers, sellers)


def _attach(groups: DataFrame, members: DataFrame, key: str, cols: list[Column | str]) -> DataFrame:
    right = members.select(F.col(key).alias("_mk"), *cols)
    return groups.join(right, F.col(key) == F.col("_mk"), "left").drop("_mk")


def sales_product(model: SalesModel, key_name: str = "product_source_id") -> DataFrame:
    """Revenue, units and sale count per (product, pet category), ranked by units then revenue; top ten flagged."""
    groups = model.facts.groupBy("product_key", "category").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("total_sales_quantity"),
        F.count(F.lit(1)).alias("sales_count"),
    )
    joined = _attach(
        groups, model.products, "product_key",
        ["product_name", F.col("product_rating").cast("decimal(7,6)").alias("avg_product_rating"), "product_reviews"],
    )
    ranked = global_rank(
        joined,
        [descending("total_sales_quantity"), descending("total_revenue"), ascending("product_key"), ascending("category")],
        "product_rank_by_sales",
    )
    return ranked.select(
        F.col("product_key").alias(key_name), "product_name", "category", "total_revenue", "total_sales_quantity",
        "sales_count", "avg_product_rating", "product_reviews", "product_rank_by_sales",
        top_n_flag("product_rank_by_sales", 10).alias("is_top_10_product"),
    )


def sales_customer(model: SalesModel, key_name: str = "customer_source_id") -> DataFrame:
    """Spend, orders and average check per customer, with the number of customers in its country."""
    groups = model.facts.groupBy("customer_key").agg(
        F.sum("sale_total_price").alias("total_purchase_amount"),
        F.count(F.lit(1)).alias("orders_count"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    joined = _attach(groups, model.customers, "customer_key", ["customer_first_name", "customer_last_name", "customer_country"])
    per_country = (
        model.customers.where(F.col("customer_country").isNotNull())
        .groupBy(F.col("customer_country").alias("_country"))
        .agg(F.count(F.lit(1)).alias("customers_in_country"))
    )
    joined = joined.join(per_country, F.col("customer_country") == F.col("_country"), "left").drop("_country")
    ranked = global_rank(joined, [descending("total_purchase_amount"), ascending("customer_key")], "customer_rank_by_revenue")
    return ranked.select(
        F.col("customer_key").alias(key_name), "customer_first_name", "customer_last_name", "customer_country",
        "total_purchase_amount", "orders_count", "avg_check", "customers_in_country", "customer_rank_by_revenue",
        top_n_flag("customer_rank_by_revenue", 10).alias("is_top_10_customer"),
    )


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add sale_year and sale_month from the leading M/d/yyyy date of ``sale_date``."""
    day = leading_date("sale_date")
    return facts.withColumn("sale_year", F.year(day)).withColumn("sale_month", F.month(day))


def sales_time(model: SalesModel) -> DataFrame:
    """Monthly totals with the revenue 1 and 12 rows earlier; missing earlier rows count as 0."""
    groups = with_calendar(model.facts).groupBy("sale_year", "sale_month").agg(
        F.sum("sale_total_price").alias("monthly_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("monthly_sales_quantity"),
        F.count(F.lit(1)).alias("orders_count"),
        F.avg("sale_total_price").alias("avg_order_size"),
    )
    series = lag_deltas(
        groups,
        [ascending("sale_year"), ascending("sale_month")],
        "monthly_revenue",
        {1: ("prev_month_revenue", "revenue_delta_vs_prev_month"), 12: ("prev_year_same_month_revenue", "revenue_delta_vs_prev_year")},
    )
    return series.select(
        "sale_year", "sale_month", "monthly_revenue", "monthly_sales_quantity", "orders_count", "avg_order_size",
        "prev_month_revenue", "prev_year_same_month_revenue", "revenue_delta_vs_prev_month", "revenue_delta_vs_prev_year",
    )


def sales_store(model: SalesModel, key_name: str = "store_email") -> DataFrame:
    """Revenue per store ranked, top five flagged, with city and country revenue totals."""
    groups = model.facts.groupBy("store_key").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    joined = _attach(groups, model.stores, "store_key", ["store_name", "store_city", "store_country"])
    ranked = global_rank(joined, [descending("total_revenue"), ascending("store_key")], "store_rank_by_revenue")
    ranked = attach_group_total(ranked, "store_city", "total_revenue", "city_total_revenue")
    ranked = attach_group_total(ranked, "store_country", "total_revenue", "country_total_revenue")
    return ranked.select(
        F.col("store_key").alias(key_name), "store_name", "store_city", "store_country", "total_revenue",
        "orders_count", "avg_check", "store_rank_by_revenue", top_n_flag("store_rank_by_revenue", 5).alias("is_top_5_store"),
        "city_total_revenue", "country_total_revenue",
    )


def sales_supplier(model: SalesModel, key_name: str = "supplier_email") -> DataFrame:
    """Revenue per supplier ranked, top five flagged, average product price over its sales, country totals."""
    pairs = model.facts.groupBy("supplier_key", "product_key").agg(
        F.sum("sale_total_price").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    priced = _attach(pairs, model.products, "product_key", ["product_price"])
    priced_n = F.when(F.col("product_price").isNotNull(), F.col("_n"))
    groups = priced.groupBy("supplier_key").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("_n").alias("orders_count"),
        F.try_divide(F.sum(F.col("product_price") * F.col("_n")), F.sum(priced_n)).cast("decimal(14,6)").alias(
            "avg_product_price"
        ),
    )
    joined = _attach(groups, model.suppliers, "supplier_key", ["supplier_name", "supplier_country"])
    ranked = global_rank(joined, [descending("total_revenue"), ascending("supplier_key")], "supplier_rank_by_revenue")
    ranked = attach_group_total(ranked, "supplier_country", "total_revenue", "country_total_revenue")
    return ranked.select(
        F.col("supplier_key").alias(key_name), "supplier_name", "supplier_country", "total_revenue", "orders_count",
        "avg_product_price", "supplier_rank_by_revenue", top_n_flag("supplier_rank_by_revenue", 5).alias("is_top_5_supplier"),
        "country_total_revenue",
    )


def sales_seller(model: SalesModel, key_name: str = "seller_source_id") -> DataFrame:
    """Revenue, orders and average sale per seller, ranked by revenue, top ten flagged, with country totals."""
    groups = model.facts.groupBy("seller_key").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    joined = _attach(groups, model.sellers, "seller_key", ["seller_first_name", "seller_last_name", "seller_country"])
    ranked = global_rank(joined, [descending("total_revenue"), ascending("seller_key")], "seller_rank_by_revenue")
    ranked = attach_group_total(ranked, "seller_country", "total_revenue", "country_total_revenue")
    return ranked.select(
        F.col("seller_key").alias(key_name), "seller_first_name", "seller_last_name", "seller_country",
        "total_revenue", "orders_count", "avg_check", "seller_rank_by_revenue",
        top_n_flag("seller_rank_by_revenue", 10).alias("is_top_10_seller"), "country_total_revenue",
    )


def product_quality(model: SalesModel, key_name: str = "product_source_id") -> DataFrame:
    """Three rankings by rating and reviews, rank-one flags, and the rating-to-units correlation on every row."""
    groups = model.facts.groupBy("product_key").agg(
        F.sum("sale_quantity").cast("bigint").alias("total_sales_quantity"),
        F.sum("sale_total_price").alias("total_revenue"),
    )
    joined = _attach(
        groups, model.products, "product_key",
        ["product_name", F.col("product_rating").cast("decimal(7,6)").alias("avg_product_rating"), "product_reviews"],
    )
    correlation = joined.agg(pearson("avg_product_rating", "total_sales_quantity")).first()[0]
    # All three rankings are numbered in one go. Negated values put NULL last where it has to be.
    rating, reviews = F.col("avg_product_rating").cast("double"), F.col("product_reviews").cast("double")
    last = F.lit(float("inf"))
    orders = {
        "highest_rating_rank": (F.coalesce(-rating, last), F.coalesce(-reviews, last)),
        "lowest_rating_rank": (rating, F.coalesce(-reviews, last)),
        "reviews_rank": (F.coalesce(-reviews, last), F.lit(0.0)),
    }
    keyed = joined.select("product_key", F.explode(F.array(*[F.struct(F.lit(n).alias("_ranking"), a.alias("_a"), b.alias("_b")) for n, (a, b) in orders.items()])).alias("_o"))
    numbered = dense_ids_per_group(keyed.select("product_key", "_o.*"), "_ranking", ["_a", "_b", "product_key"], "_rank", unique=True)
    ranks = numbered.groupBy(F.col("product_key").alias("_pk")).agg(
        *[F.max(F.when(F.col("_ranking") == name, F.col("_rank"))).cast("int").alias(name) for name in orders]
    )
    # There are as many ranks as products.
    ranked = joined.join(ranks.hint("merge"), F.col("product_key").eqNullSafe(F.col("_pk")))
    return ranked.select(
        F.col("product_key").alias(key_name), "product_name", "total_sales_quantity", "total_revenue",
        "avg_product_rating", "product_reviews", "highest_rating_rank", "lowest_rating_rank", "reviews_rank",
        top_n_flag("highest_rating_rank", 1).alias("is_highest_rated_product"),
        top_n_flag("lowest_rating_rank", 1).alias("is_lowest_rated_product"),
        top_n_flag("reviews_rank", 1).alias("is_most_reviewed_product"),
        F.lit(correlation).cast("double").alias("rating_sales_correlation"),
    )


def revenue_by_product_category(model: SalesModel) -> DataFrame:
    """Revenue, units and sale count per category of the sold product (NULL for facts without one)."""
    per_product = model.facts.groupBy("product_key").agg(
        F.sum("sale_total_price").alias("_rev"), F.sum("sale_quantity").alias("_units"), F.count(F.lit(1)).alias("_n")
    )
    joined = _attach(per_product, model.products, "product_key", ["product_category"])
    return joined.groupBy("product_category").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_sales_quantity"),
        F.sum("_n").cast("bigint").alias("orders_count"),
    )


def yearly_trend(model: SalesModel) -> DataFrame:
    """Yearly revenue, units and orders with growth against the previous calendar year."""
    years = with_calendar(model.facts).groupBy("sale_year").agg(
        F.sum("sale_total_price").alias("yearly_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("yearly_sales_quantity"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    previous = years.select((F.col("sale_year") + 1).alias("_year"), F.col("yearly_revenue").alias("prev_year_revenue"))
    joined = years.join(previous, F.col("sale_year") == F.col("_year"), "left").drop("_year")
    growth = F.try_divide(F.col("yearly_revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"))
    return joined.select(
        "sale_year", "yearly_revenue", "yearly_sales_quantity", "orders_count", "prev_year_revenue",
        growth.cast("double").alias("revenue_growth"),
    )


def calendar_months(model: SalesModel) -> DataFrame:
    """Monthly revenue against the previous calendar month and the same month a year earlier."""
    months = (
        with_calendar(model.facts)
        .where(F.col("sale_year").isNotNull())
        .groupBy("sale_year", "sale_month")
        .agg(F.sum("sale_total_price").alias("monthly_revenue"))
        .withColumn("_idx", F.col("sale_year") * 12 + F.col("sale_month") - 1)
    )

    def shifted(by: int, name: str) -> DataFrame:
        return months.select((F.col("_idx") + by).alias(f"_idx{by}"), F.col("monthly_revenue").alias(name))

    joined = months.join(shifted(1, "_pm"), F.col("_idx") == F.col("_idx1"), "left").join(
        shifted(12, "_py"), F.col("_idx") == F.col("_idx12"), "left"
    )
    prev_month = F.coalesce(F.col("_pm"), F.lit(0))
    prev_year = F.coalesce(F.col("_py"), F.lit(0))
    return joined.select(
        "sale_year", "sale_month", "monthly_revenue",
        prev_month.alias("prev_month_revenue"), prev_year.alias("prev_year_same_month_revenue"),
        F.coalesce(F.col("monthly_revenue") - prev_month, F.lit(0)).alias("revenue_delta_vs_prev_month"),
        F.coalesce(F.col("monthly_revenue") - prev_year, F.lit(0)).alias("revenue_delta_vs_prev_year"),
    )
