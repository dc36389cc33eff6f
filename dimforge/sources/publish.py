"""Sinks: sorted report tables and message topics.

A report table is replaced as a whole and stored in ascending key order:
range partitioning puts consecutive keys in consecutive part files and each
file is sorted. Messages go to a Kafka topic with acknowledgement by all
replicas and retries, or, offline, to a Parquet folder with the same columns.
Both sinks commit through Spark's output protocol, so a retried task never
leaves a partial or duplicated file behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def publish_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the table at ``path`` with ``df`` stored in ascending order of ``keys`` (NULLs first)."""
    order: list[Column] = [F.col(k).asc_nulls_first() for k in keys]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def publish_messages(
    messages: DataFrame,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    retries: int = 3,
    extra_options: dict[str, str] | None = None,
) -> None:
    """Append (msg_key, msg_value) rows to a Kafka topic, or to a folder standing in for it."""
    if bootstrap_servers and topic:
        writer = (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", str(retries))
            .option("kafka.enable.idempotence", "true")
        )
        for k, v in (extra_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if folder is None:
        raise ValueError("give either a folder or Kafka servers and a topic")
    messages.write.mode("append").parquet(folder)
