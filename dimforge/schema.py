"""Column model of the pet-shop sales export and of the warehouse built from it.

The export has 50 flat, nullable columns per sale. The loader adds ``source_file``
and ``loaded_at``. Everything else in the library refers to columns through the
names and groups defined here, so a different export only needs a new model.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 export columns in file order, with their staged Spark types.
EXPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DecimalType(10, 2)),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DecimalType(12, 2)),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DecimalType(8, 2)),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(3, 2)),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

EXPORT_NAMES: list[str] = [name for name, _ in EXPORT_COLUMNS]
EXPORT_TYPES: dict[str, T.DataType] = dict(EXPORT_COLUMNS)
TEXT_COLUMNS: list[str] = [n for n, t in EXPORT_COLUMNS if isinstance(t, T.StringType)]
NUMERIC_COLUMNS: list[str] = [n for n, t in EXPORT_COLUMNS if not isinstance(t, T.StringType)]

EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])
STAGED_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType(), True), T.StructField("loaded_at", T.TimestampType(), True)]
)
STAGED_NAMES: list[str] = [f.name for f in STAGED_SCHEMA.fields]

# Declared text lengths of the staging table; columns not listed are unlimited
# text (descriptions, addresses) or not text at all.
TEXT_LIMIT_50 = [
    "customer_postal_code", "seller_postal_code", "sale_date", "store_phone", "product_size",
    "product_release_date", "product_expiry_date", "supplier_phone",
]
TEXT_LIMIT_100 = [
    "customer_pet_type", "customer_pet_name", "customer_pet_breed", "product_category", "store_city",
    "store_state", "pet_category", "product_color", "product_brand", "product_material", "supplier_city",
]
TEXT_UNLIMITED = ["product_description", "supplier_address"]
# Columns declared as 32-bit integers in the staging table although we stage them as bigint.
INT32_ID_COLUMNS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]


def text_limit(column: str) -> int | None:
    """Declared maximum length of a staged text column, or None when unlimited or not text."""
    if column not in TEXT_COLUMNS or column in TEXT_UNLIMITED:
        return None
    if column in TEXT_LIMIT_50:
        return 50
    if column in TEXT_LIMIT_100:
        return 100
    return 255


# Attribute groups of the seven entities, as export column names.
CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code",
]
PET_SOURCE = ["customer_pet_type", "customer_pet_name", "customer_pet_breed"]
PET_ATTRS = ["pet_type", "pet_name", "pet_breed"]
SELLER_ATTRS = ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight",
    "product_color", "product_size", "product_brand", "product_material", "product_description",
    "product_rating", "product_reviews", "product_release_date", "product_expiry_date",
]
PRODUCT_TEXT = [
    "product_name", "product_category", "product_color", "product_size", "product_brand",
    "product_material", "product_description",
]
PRODUCT_DATES = ["product_release_date", "product_expiry_date"]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
]

FACT_KEYS = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id"]

# Foreign-key edges of the snowflake: (child table, key column, parent table).
SNOWFLAKE_EDGES = [
    ("dim_customer", "pet_id", "dim_pet"),
    ("fact_sale", "customer_id", "dim_customer"),
    ("fact_sale", "seller_id", "dim_seller"),
    ("fact_sale", "product_id", "dim_product"),
    ("fact_sale", "store_id", "dim_store"),
    ("fact_sale", "supplier_id", "dim_supplier"),
    ("fact_sale", "category_id", "dim_category"),
]

# Build order: pet before customer, every dimension before the fact.
WAREHOUSE_TABLES = [
    "dim_category", "dim_pet", "dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier", "fact_sale",
]
