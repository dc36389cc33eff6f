"""Sale facts against dimensions whose ids another system assigned, looked up by source row.

Such a dimension says for a source row which id its member has. All six are stored in the same
number of buckets by row, so the facts are shuffled once for all lookups and the dimensions never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimforge.operators.members import lookup_id
from dimforge.operators.numbering import ROWS_PER_RANGE, dense_ids
from dimforge.session import stored_in_buckets

ROW = "source_row_uid"
# The order that numbers source rows.
ROW_ORDER = [
    "source_file", "loaded_at", "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price", "store_email", "pet_category", "supplier_email",
]
KEYS = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id"]


def numbered_rows(staged: DataFrame) -> DataFrame:
    """The columns that order staged rows, with the number of each row from 0; NULLs come first."""
    return dense_ids(staged.select(*ROW_ORDER), ROW_ORDER, ROW, 0)


def stored_members(dimensions: dict[str, DataFrame], rows: int) -> dict[str, DataFrame]:
    """Store each dimension, (id, source_row_uid) by the fact key that it serves, in buckets fit for ``rows`` source rows."""
    buckets = rows // ROWS_PER_RANGE + 8
    return {key: stored_in_buckets(members.select("id", ROW), ROW, buckets, key) for key, members in dimensions.items()}


def facts_by_row(rows: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """One fact for each numbered source row; a key is the id stored for the row, NULL where there is none."""
    facts = rows.select(ROW, "sale_date", "sale_quantity", "sale_total_price")
    for key in KEYS:
        facts = lookup_id(facts, members[key], [(ROW, ROW)], key)
    return facts.select(ROW, "sale_date", *KEYS, "sale_quantity", "sale_total_price")
