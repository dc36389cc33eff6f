"""Relational database tables over JDBC.

Reads are split into parallel range queries on a numeric column; the bounds
come from a one-row ``min``/``max`` query so the caller does not have to know
them. Connection settings (URL, user, password, driver) always come from the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Append to (default) or overwrite a database table."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel range queries when a partition column is given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
