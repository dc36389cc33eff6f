"""What customers buy together, how valuable they are, and how their attributes changed.

A customer is a source id, merged across files. Everything starts from grouped aggregates, so
repeated rows and a product that everybody buys are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null, guarded_date
from dimforge.operators.numbering import dense_ids_per_group
from dimforge.schema import CUSTOMER_ATTRS, TEXT_COLUMNS
from dimforge.session import discard, stored

# What tells who a customer is.
PERSONAL_DATA = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_postal_code", "customer_pet_name",
]
# Products in one part of a customer's basket.
BASKET_PART = 256


def common_buyers(bought: DataFrame, customer: str, product: str, part: int = BASKET_PART) -> DataFrame:
    """(a, b, common): for every two products with a < b, the customers who bought both, if there are any.

    ``bought`` holds each pair of customer and product once. Large baskets are cut into parts of
    about ``part`` products, and every two parts of a basket meet in a row of their own: a customer
    who bought nearly everything is spread over many tasks. Pairs are counted before the shuffle.
    """
    sizes = bought.groupBy(customer).agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("_parts"))
    parts = (
        bought.join(sizes, customer)
        .groupBy(customer, "_parts", F.pmod(F.xxhash64(product), F.col("_parts")).cast("int").alias("_part"))
        .agg(F.collect_list(product).alias("_products"))
    )
    met = parts.select("*", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other")).groupBy(
        customer, F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high")
    ).agg(F.collect_list("_products").alias("_met"))
    same = F.col("_low") == F.col("_high")
    # A part may hold no product; then its partner met nobody.
    left = met.where(same | (F.size("_met") == 2)).select(same.alias("_same"), F.explode(F.element_at("_met", 1)).alias("_a"), F.element_at("_met", -1).alias("_right"))
    pairs = left.select("_same", "_a", F.explode("_right").alias("_b")).where("not _same or _a < _b")
    return pairs.groupBy(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).agg(F.count(F.lit(1)).alias("common"))


def also_bought(staged: DataFrame, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others that most of its customers also bought; of equals the smaller ids."""
    sales = staged.where("sale_customer_id is not null and sale_product_id is not null")
    bought = stored(sales.select("sale_customer_id", "sale_product_id").distinct(), "bought")
    common = stored(common_buyers(bought, "sale_customer_id", "sale_product_id"), "common-buyers")
    both_ways = common.select(F.col("a").alias("sale_product_id"), F.col("b").alias("also_bought_product_id"), "common").unionByName(
        common.select(F.col("b").alias("sale_product_id"), F.col("a").alias("also_bought_product_id"), "common")
    )
    best = Window.partitionBy("sale_product_id").orderBy(F.desc("common"), "also_bought_product_id")
    ranked = both_ways.withColumn("also_bought_rank", F.row_number().over(best)).where(F.col("also_bought_rank") <= top)
    buyers = bought.groupBy("sale_product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    return ranked.join(buyers, "sale_product_id").select(
        "sale_product_id", "also_bought_rank", "also_bought_product_id", F.col("common").alias("common_customers"),
        (F.col("common") / F.col("_buyers")).alias("customer_share"),
    )


def customer_history(staged: DataFrame) -> DataFrame:
    """One row per period in which a customer's attributes stayed the same from load to load.

    In each load a customer has the attributes of most of its rows, of equally many the smallest in
    column order. Attributes are cleansed like the feed. A state that comes back opens a new period.
    """
    cleansed = [blank_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in CUSTOMER_ATTRS]
    rows = staged.where("sale_customer_id is not null").select("sale_customer_id", "loaded_at", *cleansed)
    counted = rows.groupBy("sale_customer_id", "loaded_at", *CUSTOMER_ATTRS).agg(F.count(F.lit(1)).alias("_n"))
    # Rows compare column by column with NULL first, so the smallest has most rows, then the smallest attributes.
    loads = counted.groupBy("sale_customer_id", "loaded_at").agg(F.min(F.struct(-F.col("_n"), *CUSTOMER_ATTRS)).alias("_state"))
    states = loads.select("sale_customer_id", "loaded_at", F.struct(*[f"_state.{c}" for c in CUSTOMER_ATTRS]).alias("_state"))
    by_load = Window.partitionBy("sale_customer_id").orderBy("loaded_at")
    changed = states.withColumn("_before", F.lag("_state").over(by_load)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    until = F.lead("loaded_at").over(by_load)
    return changed.select(
        "sale_customer_id", F.row_number().over(by_load).alias("version_no"), *[F.col(f"_state.{c}").alias(c) for c in CUSTOMER_ATTRS],
        F.col("loaded_at").alias("valid_from"), until.alias("valid_to"), until.isNull().cast("int").alias("is_current"),
    )


def equal_part_scores(rows: DataFrame, measures: dict[str, Column], parts: int) -> dict[str, Column]:
    """For each measure a score from 1 to ``parts``: 1 + floor(parts * share of rows with a lower value); NULL is lowest.

    Equal values get equal scores. A row has at least x lower ones if its value is above that of the
    x-th row in order, so the few values at the borders of the parts decide; all measures are
    numbered together to find them.
    """
    count = rows.count()
    melted = None
    for name, measure in measures.items():
        part = rows.select(F.lit(name).alias("_measure"), measure.cast("decimal(38,2)").alias("_value"))
        melted = part if melted is None else melted.unionByName(part)
    borders = [-(-k * count // parts) for k in range(1, parts)] if count else []
    numbered = dense_ids_per_group(melted, "_measure", ["_value"], "_place")
    found = {(r["_measure"], r["_place"]): r["_value"] for r in numbered.where(F.col("_place").isin(borders)).collect()}

    def score(name: str, measure: Column) -> Column:
        total = F.lit(1)
        for place in borders:
            border = found[name, place]
            above = measure.isNotNull() if border is None else F.coalesce(measure.cast("decimal(38,2)") > F.lit(border), F.lit(False))
            total = total + above.cast("int")
        return total

    return {name: score(name, measure) for name, measure in measures.items()}


def customer_segments(staged: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    customers = stored(
        staged.where("sale_customer_id is not null").groupBy("sale_customer_id").agg(
            F.max(guarded_date("sale_date")).alias("last_sale_date"), F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_total_price").cast("decimal(22,2)").alias("total_purchase_amount"),
        ),
        "customers",
    )
    scores = equal_part_scores(
        customers,
        {"recency_score": F.unix_date("last_sale_date"), "frequency_score": F.col("orders_count"), "monetary_score": F.col("total_purchase_amount")},
        5,
    )
    scored = customers.select("*", *[score.alias(name) for name, score in scores.items()])
    return scored.withColumn("segment", F.concat(*[F.col(name).cast("string") for name in scores]))


def without_inactive_customers(staged: DataFrame, before: str) -> DataFrame:
    """All rows of ``staged``, those of customers whose last purchase lies before the day ``before`` without personal data.

    A customer without any readable sale date counts as active. Rows without a customer go by their
    own date. Country, pet type and breed stay, so that reports by them stay the same.
    """
    day = F.lit(before).cast("date")
    old = F.coalesce(guarded_date("sale_date") < day, F.lit(False))
    recent = F.coalesce(guarded_date("sale_date") >= day, F.lit(False))
    customers = staged.where("sale_customer_id is not null").groupBy("sale_customer_id")
    last = customers.agg(F.max(guarded_date("sale_date")).alias("_last")).where(F.col("_last") < day)
    # Stored, so that Spark knows how few they are and moves the staged rows only if they are many.
    inactive = stored(last.select("sale_customer_id", F.lit(True).alias("_inactive")), "inactive-customers")
    # Whoever made a recent purchase is active, so its row needs no look at the customer.
    marked = staged.where(~recent).join(inactive, "sale_customer_id", "left")
    erase = F.col("_inactive").isNotNull() | (F.col("sale_customer_id").isNull() & old)
    judged = marked.select(*[F.when(~erase, F.col(c)).alias(c) if c in PERSONAL_DATA else F.col(c) for c in staged.columns])
    return staged.where(recent).unionByName(judged)
