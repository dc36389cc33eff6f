"""Tables that are replaced as a whole and can be read at any time, also while they are rewritten from themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import exists


class VersionedTable:
    """A table kept as numbered versions below ``root``; readers see the newest one that is complete.

    A version counts once its marker is written, which is the last step. A failure before that
    leaves the table as it was, and the next attempt writes the same version anew. Earlier versions
    stay for readers that have already begun; whoever owns the folder removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def newest(self) -> int:
        """The number of the newest complete version, 0 if there is none."""
        if not exists(self.spark, f"{self.root}/_complete"):
            return 0
        return self.spark.read.parquet(f"{self.root}/_complete").agg({"version": "max"}).first()[0]

    def read(self) -> DataFrame:
        version = self.newest()
        if not version:
            raise FileNotFoundError(f"no complete version below {self.root}")
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, which may come from this table, as its next version."""
        version = self.newest() + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        marker = self.spark.range(version, version + 1).withColumnRenamed("id", "version")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_complete")
