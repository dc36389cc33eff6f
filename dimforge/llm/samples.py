"""Bounded random samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by(df: DataFrame, group: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` random rows of each value of ``group``, all where there are fewer, never over twice as many in total.

    ``group`` must have few values, such as a class label. Rows where it is null are left out.
    """
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    shares = {r[group]: min(1.0, rows / r["count"]) for r in counts}
    return df.sampleBy(group, shares, seed).limit(max(1, 2 * rows * len(shares)))
