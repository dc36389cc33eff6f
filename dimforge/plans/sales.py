"""Summaries of the staged sales: product classes, subtotals, cohorts and sales that should not have happened.

Every staged row is a sale, repeats and refunds included. Sums ignore NULLs. A product or customer
is a source id, merged across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null, guarded_date
from dimforge.operators.numbering import dense_ids, descending
from dimforge.plans.marts import with_calendar

# Ranked products whose running total is taken in one task.
RANKS_AT_ONCE = 1 << 16


def _money(amount: Column) -> Column:
    return amount.cast("decimal(22,2)")


def _sales_measures() -> list[Column]:
    """Customers, sales, units and revenue of a group."""
    return [
        F.count_distinct("sale_customer_id").alias("customers_count"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").cast("bigint").alias("total_sales_quantity"),
        _money(F.sum("sale_total_price")).alias("total_revenue"),
    ]


def earlier_total(ranked: DataFrame, rank: str, amount: Column, at_once: int = RANKS_AT_ONCE) -> DataFrame:
    """Add ``_earlier``, the sum of ``amount`` over all rows of lower rank, and ``_total``, that of all rows.

    Rows are summed in blocks of ``at_once`` ranks; only the blocks' totals, one row each, pass through one task.
    """
    rows = ranked.withColumn("_block", F.floor((F.col(rank) - 1) / at_once)).withColumn("_amount", amount)
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.sum("_amount").alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(everything).alias("_total")
    )
    within = Window.partitionBy("_block").orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return summed.join(blocks, "_block").withColumn("_earlier", F.col("_before") + F.col("_within")).drop("_block", "_amount", "_within", "_before")


def abc_classes(staged: DataFrame) -> DataFrame:
    """Products by revenue: A while those before have less than 80% of all revenue, B while less than 95%, C for the rest.

    Products without positive revenue are C and have no share.
    """
    products = staged.where("sale_product_id is not null").groupBy("sale_product_id").agg(_money(F.sum("sale_total_price")).alias("total_revenue"))
    ranked = dense_ids(products, [descending("total_revenue"), "sale_product_id"], "revenue_rank", unique=True)
    summed = earlier_total(ranked, "revenue_rank", F.greatest("total_revenue", F.lit(0).cast("decimal(22,2)")))
    earns, earlier, total = F.col("total_revenue") > 0, F.col("_earlier"), F.col("_total")
    return summed.select(
        "sale_product_id", "total_revenue", F.col("revenue_rank").cast("bigint"),
        F.when(earns, (earlier + F.col("total_revenue")).cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(earns & (earlier * 5 < total * 4), "A").when(earns & (earlier * 20 < total * 19), "B").otherwise("C").alias("abc_class"),
    )


def sales_cube(staged: DataFrame) -> DataFrame:
    """All subtotals by year, product category, customer country and store country; ``grouped_by`` names the columns of each."""
    dimensions = ["sale_year", "product_category", "customer_country", "store_country"]
    sales = with_calendar(staged).select(
        "sale_year", *[blank_to_null(c).alias(c) for c in dimensions[1:]], "sale_customer_id", "sale_quantity", "sale_total_price"
    )
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in dimensions])
    return sales.cube(*dimensions).agg(named.alias("grouped_by"), *_sales_measures()).select(
        "grouped_by", *dimensions, "orders_count", "customers_count", "total_sales_quantity", "total_revenue"
    )


def pet_category_mix(staged: DataFrame) -> DataFrame:
    """For which pet categories the owners of each type of pet buy, with the share of the type's sales."""
    sales = staged.select(
        blank_to_null("customer_pet_type").alias("pet_type"), blank_to_null("pet_category").alias("pet_category"),
        "sale_customer_id", "sale_quantity", "sale_total_price",
    )
    groups = sales.groupBy("pet_type", "pet_category").agg(*_sales_measures())
    # A type has one row per category here, however many sales it has.
    return groups.withColumn("order_share", F.col("orders_count") / F.sum("orders_count").over(Window.partitionBy("pet_type")))


def expired_sales(staged: DataFrame) -> DataFrame:
    """Per store e-mail, sales after the product's expiry date and before its release date; unreadable dates prove nothing."""
    sold = guarded_date("sale_date")
    sales = staged.select(
        blank_to_null("store_email").alias("store_email"), "sale_total_price",
        (sold > guarded_date("product_expiry_date")).alias("_expired"), (sold < guarded_date("product_release_date")).alias("_unreleased"),
    )
    revenue = lambda found: _money(F.coalesce(F.sum(F.when(F.col(found), F.col("sale_total_price"))), F.lit(0)))
    return sales.groupBy("store_email").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if("_expired").alias("expired_orders"), revenue("_expired").alias("expired_revenue"),
        F.count_if("_unreleased").alias("unreleased_orders"), revenue("_unreleased").alias("unreleased_revenue"),
    )


def retention_cohorts(staged: DataFrame) -> DataFrame:
    """How many customers first seen in a month buy again in each later month, and what they spend."""
    sales = staged.select("sale_customer_id", F.trunc(guarded_date("sale_date"), "month").alias("_month"), "sale_total_price")
    # From here on a customer has one row per month.
    months = sales.where("sale_customer_id is not null and _month is not null").groupBy("sale_customer_id", "_month").agg(F.sum("sale_total_price").alias("_spent"))
    cohorts = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("sale_customer_id")))
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    groups = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), _money(F.sum("_spent")).alias("total_revenue")
    )
    # In its first month every customer of a cohort is active.
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return groups.withColumn("cohort_customers", customers).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_share"), "total_revenue",
    )
