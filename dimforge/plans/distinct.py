"""The distinct snowflake: one member per distinct trimmed attribute tuple within a load batch.

Text is trimmed of U+0020 only. Members are deduplicated together with their
batch, so the same customer loaded in two files gives two members, and a
source id seen with two attribute versions in one batch gives two members whose
facts are then multiplied. Facts are deduplicated over their nine columns, so
identical sales collapse. Both effects are kept on purpose: the audits expose
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import guarded_date, present, trim_spaces
from dimforge.operators.members import lookup_id, smallest_ids
from dimforge.operators.numbering import dense_ids
from dimforge.schema import PRODUCT_ATTRS, PRODUCT_DATES, PRODUCT_TEXT, SELLER_ATTRS, STORE_ATTRS, SUPPLIER_ATTRS

LOAD_KEY = ["source_file", "loaded_at"]
DISTINCT_FACT_COLUMNS = [
    "sale_date", "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id",
    "sale_quantity", "sale_total_price",
]
# Customer attributes in the order that numbers members.
CUSTOMER_ORDER = [
    "customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_postal_code",
    "customer_age",
]
CUSTOMER_OUTPUT = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
    "customer_postal_code",
]


def load_batches(staged: DataFrame) -> DataFrame:
    """One batch per load of a file, numbered from 1 by (source_file, loaded_at): batch_id, source_file, loaded_at, row_count."""
    loads = staged.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    return dense_ids(loads, LOAD_KEY, "batch_id", unique=True).select("batch_id", *LOAD_KEY, "row_count")


def stamp_batches(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``batch_id`` to every staged row (one small row per load is joined to each row)."""
    right = batches.select("batch_id", F.col("source_file").alias("_b_file"), F.col("loaded_at").alias("_b_at"))
    cond = F.col("source_file").eqNullSafe(F.col("_b_file")) & F.col("loaded_at").eqNullSafe(F.col("_b_at"))
    return staged.join(right, cond, "left").drop("_b_file", "_b_at")


def _trimmed(cols: list[str]) -> list[Column]:
    return [trim_spaces(c).alias(c) for c in cols]


def _number(members: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    return dense_ids(members, ["batch_id", *order], "id", unique=True).select("id", *columns, "batch_id")


def dim_category(rows: DataFrame) -> DataFrame:
    members = rows.where(present("pet_category")).select(trim_spaces("pet_category").alias("category"), "batch_id")
    return _number(members.distinct(), ["category"], ["category"])


def dim_pet(rows: DataFrame) -> DataFrame:
    members = rows.where(present("customer_pet_type")).select(
        trim_spaces("customer_pet_type").alias("pet_type"),
        trim_spaces("customer_pet_name").alias("pet_name"),
        trim_spaces("customer_pet_breed").alias("pet_breed"),
        "batch_id",
    )
    cols = ["pet_type", "pet_name", "pet_breed"]
    return _number(members.distinct(), cols, cols)


def dim_customer(rows: DataFrame, pets: DataFrame) -> DataFrame:
    admitted = rows.where(F.col("sale_customer_id").isNotNull()).select(
        *_trimmed(["customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_postal_code"]),
        "customer_age",
        trim_spaces("customer_pet_type").alias("_pt"),
        trim_spaces("customer_pet_name").alias("_pn"),
        trim_spaces("customer_pet_breed").alias("_pb"),
        F.col("sale_customer_id").alias("source_id"),
        "batch_id",
    )
    linked = lookup_id(
        admitted,
        pets,
        [("batch_id", "batch_id"), ("_pt", "pet_type"), ("_pn", "pet_name"), ("_pb", "pet_breed")],
        "pet_id",
    )
    members = linked.select(*CUSTOMER_OUTPUT, "pet_id", "source_id", "batch_id").distinct()
    return _number(members, ["source_id", *CUSTOMER_ORDER, "pet_id"], [*CUSTOMER_OUTPUT, "pet_id", "source_id"])


def dim_product(rows: DataFrame) -> DataFrame:
    cols = []
    for c in PRODUCT_ATTRS:
        if c in PRODUCT_TEXT:
            cols.append(trim_spaces(c).alias(c))
        elif c in PRODUCT_DATES:
            cols.append(guarded_date(c).alias(c))
        else:
            cols.append(F.col(c))
    members = rows.where(F.col("sale_product_id").isNotNull()).select(
        *cols, F.col("sale_product_id").alias("source_id"), "batch_id"
    )
    return _number(members.distinct(), ["source_id", *PRODUCT_ATTRS], [*PRODUCT_ATTRS, "source_id"])


def dim_seller(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("sale_seller_id").isNotNull()).select(
        *_trimmed(SELLER_ATTRS), F.col("sale_seller_id").alias("source_id"), "batch_id"
    )
    return _number(members.distinct(), ["source_id", *SELLER_ATTRS], [*SELLER_ATTRS, "source_id"])


def dim_store(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("store_name").isNotNull()).select(*_trimmed(STORE_ATTRS), "batch_id")
    return _number(members.distinct(), STORE_ATTRS, STORE_ATTRS)


def dim_supplier(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("supplier_name").isNotNull()).select(*_trimmed(SUPPLIER_ATTRS), "batch_id")
    return _number(members.distinct(), SUPPLIER_ATTRS, SUPPLIER_ATTRS)


def fact_rows(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve the six keys of every staged row inside its batch, before deduplication (keeps batch_id)."""
    keyed = rows.select(
        "batch_id", "sale_date", "sale_quantity", "sale_total_price", "sale_customer_id", "sale_seller_id",
        "sale_product_id",
        trim_spaces("pet_category").alias("_cat"),
        trim_spaces("store_name").alias("_store_name"),
        trim_spaces("store_email").alias("_store_email"),
        trim_spaces("supplier_name").alias("_supplier_name"),
        trim_spaces("supplier_email").alias("_supplier_email"),
    )

    def keys(table: str, cols: list[str]) -> DataFrame:
        return dims[table].select("id", "batch_id", *cols)

    keyed = lookup_id(keyed, keys("dim_category", ["category"]), [("batch_id", "batch_id"), ("_cat", "category")], "category_id")
    keyed = lookup_id(
        keyed, keys("dim_customer", ["source_id"]), [("batch_id", "batch_id"), ("sale_customer_id", "source_id")], "customer_id"
    )
    keyed = lookup_id(
        keyed, keys("dim_seller", ["source_id"]), [("batch_id", "batch_id"), ("sale_seller_id", "source_id")], "seller_id"
    )
    keyed = lookup_id(
        keyed, keys("dim_product", ["source_id"]), [("batch_id", "batch_id"), ("sale_product_id", "source_id")], "product_id"
    )
    for table, fk, pairs in [
        ("dim_store", "store_id", [("batch_id", "batch_id"), ("_store_name", "store_name"), ("_store_email", "store_email")]),
        ("dim_supplier", "supplier_id",
         [("batch_id", "batch_id"), ("_supplier_name", "supplier_name"), ("_supplier_email", "supplier_email")]),
    ]:
        keyed = lookup_id(keyed, smallest_ids(dims[table], pairs), pairs, fk)
    return keyed.select("batch_id", *DISTINCT_FACT_COLUMNS)


def fact_sale(resolved: DataFrame) -> DataFrame:
    """Distinct fact tuples over the nine columns, numbered in their own order."""
    distinct = resolved.select(*DISTINCT_FACT_COLUMNS).distinct()
    return dense_ids(distinct, DISTINCT_FACT_COLUMNS, "id", unique=True).select("id", *DISTINCT_FACT_COLUMNS)


def build_distinct(staged: DataFrame) -> dict[str, DataFrame]:
    """All eight tables of the distinct snowflake (dimensions still carry ``batch_id``), plus ``load_batches``."""
    dims = build_dimensions(staged)
    return dims | {"fact_sale": fact_sale(fact_rows(stamp_batches(staged, dims["load_batches"]), dims))}


def build_dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions and ``load_batches``."""
    batches = load_batches(staged)
    rows = stamp_batches(staged, batches)
    dims: dict[str, DataFrame] = {"load_batches": batches}
    dims["dim_category"] = dim_category(rows)
    dims["dim_pet"] = dim_pet(rows)
    dims["dim_customer"] = dim_customer(rows, dims["dim_pet"])
    dims["dim_product"] = dim_product(rows)
    dims["dim_seller"] = dim_seller(rows)
    dims["dim_store"] = dim_store(rows)
    dims["dim_supplier"] = dim_supplier(rows)
    return dims


def drop_lineage(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Remove ``batch_id`` from every dimension and the batch registry itself; ``source_id`` stays."""
    return {
        name: (df.drop("batch_id") if name.startswith("dim_") else df)
        for name, df in tables.items()
        if name != "load_batches"
    }
