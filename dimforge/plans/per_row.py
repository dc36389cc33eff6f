"""The per-row snowflake: every staged row is its own member of every dimension.

Rows are numbered once, densely and deterministically, by (source_file,
loaded_at, id). Every dimension id and every fact key is that row number plus
one, so the fact needs no joins at all and rows and revenue are conserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import fill_unknown, guarded_date, trim_spaces
from dimforge.operators.numbering import dense_ids
from dimforge.schema import (
    CUSTOMER_ATTRS,
    PRODUCT_ATTRS,
    PRODUCT_DATES,
    PRODUCT_TEXT,
    SELLER_ATTRS,
    STORE_ATTRS,
    SUPPLIER_ATTRS,
)

ROW_ORDER = ["source_file", "loaded_at", "id"]
LINEAGE = ["source_file", "source_row_uid"]


def with_row_uid(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``source_row_uid``: the row's position from 0 in (source_file, loaded_at, id) order, NULL id first.

    Only ``columns`` (all by default) and those of the order are read and kept.
    """
    if columns is not None:
        staged = staged.select(*dict.fromkeys([*ROW_ORDER, *columns]))
    return dense_ids(staged, ROW_ORDER, "source_row_uid", start=0)


def _member_id() -> F.Column:
    return (F.col("source_row_uid") + F.lit(1)).cast("bigint")


def dim_category(rows: DataFrame) -> DataFrame:
    return rows.select(_member_id().alias("id"), fill_unknown("pet_category").alias("category"), *LINEAGE)


def dim_pet(rows: DataFrame) -> DataFrame:
    return rows.select(
        _member_id().alias("id"),
        fill_unknown("customer_pet_type").alias("pet_type"),
        fill_unknown("customer_pet_name").alias("pet_name"),
        fill_unknown("customer_pet_breed").alias("pet_breed"),
        *LINEAGE,
    )


def dim_customer(rows: DataFrame) -> DataFrame:
    attrs = [F.col(c) if c == "customer_age" else trim_spaces(c).alias(c) for c in CUSTOMER_ATTRS]
    return rows.select(
        _member_id().alias("id"), *attrs, _member_id().alias("pet_id"),
        F.col("sale_customer_id").alias("source_id"), *LINEAGE,
    )


def dim_product(rows: DataFrame) -> DataFrame:
    attrs = []
    for c in PRODUCT_ATTRS:
        if c in PRODUCT_TEXT:
            attrs.append(trim_spaces(c).alias(c))
        elif c in PRODUCT_DATES:
            attrs.append(guarded_date(c).alias(c))
        else:
            attrs.append(F.col(c))
    return rows.select(_member_id().alias("id"), *attrs, F.col("sale_product_id").alias("source_id"), *LINEAGE)


def dim_seller(rows: DataFrame) -> DataFrame:
    return rows.select(
        _member_id().alias("id"), *[trim_spaces(c).alias(c) for c in SELLER_ATTRS],
        F.col("sale_seller_id").alias("source_id"), *LINEAGE,
    )


def dim_store(rows: DataFrame) -> DataFrame:
    return rows.select(_member_id().alias("id"), *[fill_unknown(c).alias(c) for c in STORE_ATTRS], *LINEAGE)


def dim_supplier(rows: DataFrame) -> DataFrame:
    return rows.select(_member_id().alias("id"), *[fill_unknown(c).alias(c) for c in SUPPLIER_ATTRS], *LINEAGE)


def fact_sale(rows: DataFrame) -> DataFrame:
    key = _member_id()
    return rows.select(
        key.alias("id"), "sale_date",
        key.alias("customer_id"), key.alias("seller_id"), key.alias("product_id"),
        key.alias("store_id"), key.alias("supplier_id"), key.alias("category_id"),
        "sale_quantity", "sale_total_price",
    )


def build_per_row(staged: DataFrame) -> dict[str, DataFrame]:
    """All eight tables of the per-row snowflake, from one numbering of the staged rows."""
    return per_row_tables(with_row_uid(staged))


def per_row_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """All eight tables from rows that have their ``source_row_uid``."""
    return {
        "dim_category": dim_category(rows),
        "dim_pet": dim_pet(rows),
        "dim_customer": dim_customer(rows),
        "dim_product": dim_product(rows),
        "dim_seller": dim_seller(rows),
        "dim_store": dim_store(rows),
        "dim_supplier": dim_supplier(rows),
        "fact_sale": fact_sale(rows),
    }
