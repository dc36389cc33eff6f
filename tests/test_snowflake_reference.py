"""The distinct and per-row snowflake tables equal independently written DuckDB queries."""

import pytest
from reference import assert_same

from dimforge.jobs import snowflake as s

CASES = [
    (s.distinct_dim_category, s.DISTINCT_CATEGORY_SQL),
    (s.distinct_dim_pet, s.DISTINCT_PET_SQL),
    (s.distinct_dim_customer, s.DISTINCT_CUSTOMER_SQL),
    (s.distinct_dim_product, s.DISTINCT_PRODUCT_SQL),
    (s.distinct_dim_seller, s.DISTINCT_SELLER_SQL),
    (s.distinct_dim_store, s.DISTINCT_STORE_SQL),
    (s.distinct_dim_supplier, s.DISTINCT_SUPPLIER_SQL),
    (s.distinct_fact_sale, s.DISTINCT_FACT_SQL),
    (s.revenue_conservation_audit, s.REVENUE_CONSERVATION_SQL),
    (s.per_row_dim_category, s.PER_ROW_CATEGORY_SQL),
    (s.per_row_dim_pet, s.PER_ROW_PET_SQL),
    (s.per_row_dim_customer, s.PER_ROW_CUSTOMER_SQL),
    (s.per_row_dim_product, s.PER_ROW_PRODUCT_SQL),
    (s.per_row_dim_seller, s.PER_ROW_SELLER_SQL),
    (s.per_row_dim_store, s.PER_ROW_STORE_SQL),
    (s.per_row_dim_supplier, s.PER_ROW_SUPPLIER_SQL),
    (s.per_row_fact_sale, s.PER_ROW_FACT_SQL),
    (s.distinct_snowflake_build, s.DISTINCT_BUILD_SQL),
    (s.warehouse_refresh, s.REFRESH_SQL),
    (s.mode_reconciliation, s.MODE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snowflake_table_matches_reference(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    result = job(spark, folder)
    if scale == "odd" and job.__name__.startswith("per_row"):
        # The odd tables repeat (file, load time, id) on rows that differ, and the
        # order among such rows is free: compare without the row numbers, and
        # check the numbers themselves separately.
        numbers = [c for c in result.columns if c == "source_row_uid" or c == "id" or c.endswith("_id") and c != "source_id"]
        ids = sorted(r["id"] for r in result.select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
        kept = [c for c in result.columns if c not in numbers]
        sql = f"SELECT {', '.join(kept)} FROM ({sql})"
        result = result.select(*kept)
    assert_same(result, folder, sql)
