"""Jobs over staged rows equal independently written DuckDB queries over the same tables."""

import pytest
from reference import assert_same

from dimforge.jobs import staged

CASES = [
    (staged.trim_wide_text, staged.TRIMMED_TEXT_SQL),
    (staged.blank_to_null_cleanse, staged.BLANK_TO_NULL_SQL),
    (staged.guarded_date_parse, staged.GUARDED_DATES_SQL),
    (staged.sale_calendar_parts, staged.CALENDAR_PARTS_SQL),
    (staged.customers_by_country, staged.CUSTOMERS_BY_COUNTRY_SQL),
    (staged.rating_sales_correlation, staged.RATING_CORRELATION_SQL),
    (staged.product_name_token_frequency, staged.TOKEN_FREQUENCY_SQL),
    (staged.product_name_token_pairs, staged.TOKEN_PAIRS_SQL),
    (staged.customer_version_conflicts, staged.VERSION_CONFLICTS_SQL),
    (staged.load_batch_registry, staged.LOAD_BATCHES_SQL),
    (staged.source_row_uid, staged.ROW_UIDS_SQL),
    (staged.surrogate_key_assign, staged.NEW_PRODUCT_KEYS_SQL),
    (staged.key_repair, staged.REPAIRED_KEYS_SQL),
    (staged.exact_duplicate_removal, staged.DISTINCT_ROWS_SQL),
    (staged.primary_key_check, staged.PRIMARY_KEYS_SQL),
    (staged.schema_conformance_check, staged.SCHEMA_CONFORMANCE_SQL),
    (staged.late_load_audit, staged.LATE_LOADS_SQL),
    (staged.report_publish, staged.STORED_STORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_job_matches_reference(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
