"""The report marts equal independently written DuckDB queries over the same tables."""

import pytest
from reference import assert_same

from dimforge.jobs import marts

CASES = [
    (marts.rpt_sales_product, marts.PRODUCT_SALES_SQL),
    (marts.rpt_sales_customer, marts.CUSTOMER_SALES_SQL),
    (marts.rpt_sales_time, marts.MONTHLY_SALES_SQL),
    (marts.rpt_sales_store, marts.STORE_SALES_SQL),
    (marts.rpt_sales_supplier, marts.SUPPLIER_SALES_SQL),
    (marts.rpt_product_quality, marts.PRODUCT_QUALITY_SQL),
    (marts.revenue_by_product_category, marts.CATEGORY_REVENUE_SQL),
    (marts.yearly_sales_trend, marts.YEARLY_TREND_SQL),
    (marts.calendar_month_comparison, marts.CALENDAR_MONTHS_SQL),
    (marts.seller_sales_mart, marts.SELLER_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
