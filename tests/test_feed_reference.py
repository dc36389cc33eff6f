"""Feed jobs equal independently written DuckDB queries over the same messages."""

import pytest
from reference import assert_same

from dimforge.jobs import feed

CASES = [
    (feed.message_decode, feed.DECODED_MESSAGES_SQL),
    (feed.first_seen_dim_pet, feed.FEED_PET_SQL),
    (feed.first_seen_dim_customer, feed.FEED_CUSTOMER_SQL),
    (feed.first_seen_dim_seller, feed.FEED_SELLER_SQL),
    (feed.first_seen_dim_supplier, feed.FEED_SUPPLIER_SQL),
    (feed.first_seen_dim_store, feed.FEED_STORE_SQL),
    (feed.first_seen_dim_category, feed.FEED_CATEGORY_SQL),
    (feed.first_seen_dim_product, feed.FEED_PRODUCT_SQL),
    (feed.first_seen_fact_sale, feed.FEED_FACT_SQL),
    (feed.row_count_audit, feed.FEED_ROW_COUNTS_SQL),
    (feed.missing_key_audit, feed.FEED_MISSING_KEYS_SQL),
    (feed.message_duplicate_audit, feed.REPEATED_MESSAGES_SQL),
    (feed.foreign_key_check, feed.FEED_FOREIGN_KEYS_SQL),
    (feed.cascade_delete, feed.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_reference(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
