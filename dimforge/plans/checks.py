"""Integrity checks that return their findings as DataFrames instead of failing silently.

Primary keys: non-null and unique ids. Foreign keys: every non-null key on a
snowflake edge exists in its parent. Schema conformance: declared text lengths
and 32-bit integer ranges, checked on staged values. Cascade delete: members
and everything that depends on them, removed transitively. Each check is one
aggregate or one anti/semi join per table or edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.schema import EXPORT_NAMES, INT32_ID_COLUMNS, SNOWFLAKE_EDGES, text_limit

KEY_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("null_ids", T.LongType(), False),
        T.StructField("duplicate_ids", T.LongType(), False),
        T.StructField("duplicate_rows", T.LongType(), False),
    ]
)


def key_profile(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """One row: rows, NULL ids, distinct ids used more than once, and rows carrying such ids."""
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.col(id_col).isNotNull() & (F.col("_n") > 1)
    return per_id.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(repeated).cast("bigint").alias("duplicate_ids"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def primary_key_check(tables: dict[str, DataFrame], id_col: str = "id") -> DataFrame:
    """One row per table: table_name, row_count, null_ids, duplicate_ids (distinct values), ok."""
    profiles = None
    for name, df in tables.items():
        p = key_profile(df, name, id_col)
        profiles = p if profiles is None else profiles.unionByName(p)
    return profiles.select(
        "table_name", "row_count", "null_ids", "duplicate_ids",
        ((F.col("null_ids") == 0) & (F.col("duplicate_ids") == 0)).alias("ok"),
    )


def foreign_key_check(tables: dict[str, DataFrame], edges=SNOWFLAKE_EDGES) -> DataFrame:
    """One row per edge: child, fk_column, parent, checked (non-null keys) and orphans (keys not in the parent)."""
    rows = None
    for child, fk, parent in edges:
        # A parent may have as many rows as its child, so it is never sent to the driver to be copied to every task.
        keys = tables[child].groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_fk").isNotNull())
        parents = tables[parent].select(F.col("id").alias("_pid")).distinct()
        joined = keys.join(parents.hint("merge"), F.col("_fk") == F.col("_pid"), "left")
        row = joined.agg(
            F.lit(child).alias("child"), F.lit(fk).alias("fk_column"), F.lit(parent).alias("parent"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("_pid").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def require_clean(primary: DataFrame, foreign: DataFrame) -> None:
    """Raise when any primary-key or foreign-key check found a violation."""
    bad_pk = primary.where(~F.col("ok")).select("table_name").collect()
    bad_fk = foreign.where(F.col("orphans") > 0).select("child", "fk_column").collect()
    if bad_pk or bad_fk:
        raise RuntimeError(
            "key check failed: "
            + ", ".join([f"primary key of {r['table_name']}" for r in bad_pk] + [f"{r['child']}.{r['fk_column']}" for r in bad_fk])
        )


def schema_conformance(staged: DataFrame) -> DataFrame:
    """Per export column: values longer than the declared text length, and ids outside the 32-bit range."""
    aggs = []
    for name in EXPORT_NAMES:
        limit = text_limit(name)
        long = F.count_if(F.length(name) > F.lit(limit)) if limit is not None else F.lit(0)
        if name in INT32_ID_COLUMNS:
            outside = F.count_if((F.col(name) < F.lit(-(2**31))) | (F.col(name) > F.lit(2**31 - 1)))
        else:
            outside = F.lit(0)
        aggs += [long.cast("bigint").alias(f"{name}__long"), outside.cast("bigint").alias(f"{name}__range")]
    totals = staged.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__long").alias("too_long"), F.col(f"{n}__range").alias("out_of_range"))
            for n in EXPORT_NAMES
        ]
    )
    return totals.select(F.explode(cells).alias("_c")).select("_c.*")


def cascade_delete(tables: dict[str, DataFrame], doomed_pets: DataFrame) -> dict[str, DataFrame]:
    """Remove the given pets, the customers pointing at them, and those customers' facts.

    ``doomed_pets`` holds an ``id`` column. Facts with a NULL customer stay.
    Returns the three rewritten tables plus ``deleted_<table>`` id lists.
    """
    pets = tables["dim_pet"]
    gone_pets = doomed_pets.select("id").distinct()
    customers = tables["dim_customer"]
    gone_customers = customers.join(gone_pets.withColumnRenamed("id", "pet_id"), "pet_id", "left_semi").select("id")
    facts = tables["fact_sale"]
    gone_facts = facts.join(gone_customers.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi").select("id")
    return {
        "dim_pet": pets.join(gone_pets, "id", "left_anti"),
        "dim_customer": customers.join(gone_customers, "id", "left_anti"),
        "fact_sale": facts.join(gone_facts, "id", "left_anti"),
        "deleted_dim_pet": gone_pets,
        "deleted_dim_customer": gone_customers,
        "deleted_fact_sale": gone_facts,
    }


def rewrite_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` (replacing it) and return the stored versions."""
    stored = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    return stored
