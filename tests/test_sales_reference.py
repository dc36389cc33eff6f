"""Sales summaries equal independently written DuckDB queries over the same tables."""

import pytest
from pyspark.sql import functions as F
from reference import assert_same

from dimforge.jobs import sales
from dimforge.plans.sales import earlier_total

CASES = [
    (sales.product_abc_classes, sales.ABC_CLASSES_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (sales.pet_category_mix, sales.PET_CATEGORY_MIX_SQL),
    (sales.expired_sales_audit, sales.EXPIRED_SALES_SQL),
    (sales.customer_retention_cohorts, sales.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_running_totals_go_on_from_block_to_block(spark):
    ranked = spark.range(1, 51).withColumnRenamed("id", "place")
    rows = earlier_total(ranked, "place", F.col("place"), at_once=7).collect()
    assert {r["place"]: (r["_earlier"], r["_total"]) for r in rows} == {n: (n * (n - 1) // 2, 1275) for n in range(1, 51)}
