"""Ranking flags, row-offset comparisons and group totals.

Group totals are computed with a grouped aggregate and joined back instead of a
``partitionBy`` window, so a hot group is pre-aggregated map-side rather than
sent whole to one task. The only unpartitioned window here is ``lag_deltas``,
which callers use on calendar-month series whose length is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.numbering import ascending, range_count
from dimforge.session import discard, stored


def top_n_flag(rank: Column | str, n: int) -> Column:
    """1 when the rank is at most ``n``, else 0. No row is removed."""
    col = F.col(rank) if isinstance(rank, str) else rank
    return F.when(col <= F.lit(n), F.lit(1)).otherwise(F.lit(0))


def lag_deltas(series: DataFrame, order: list[Column], value: str, offsets: dict[int, tuple[str, str]]) -> DataFrame:
    """For each offset k, add the value k rows earlier and the difference from it.

    ``offsets`` maps k to (previous column, delta column). A missing earlier value
    gives 0 for both; the difference is taken before the 0 is filled in.
    """
    w = Window.orderBy(*order)
    out = series
    for k, (prev_col, delta_col) in offsets.items():
        earlier = F.lag(F.col(value), k).over(w)
        out = out.withColumn(delta_col, F.coalesce(F.col(value) - earlier, F.lit(0))).withColumn(
            prev_col, F.coalesce(earlier, F.lit(0))
        )
    return out


def attach_group_total(df: DataFrame, key: str, measure: str, out_col: str) -> DataFrame:
    """Add the sum of ``measure`` over all rows sharing ``key`` (NULL keys form one group).

    Keys such as a city often have few values; then the totals (one row per
    key) are small and adaptive execution turns the join into a broadcast from
    their measured size, so rows are not funnelled into one task per key.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias(out_col)).withColumnRenamed(key, "_gt_key")
    return df.join(totals, F.col(key).eqNullSafe(F.col("_gt_key")), "left").drop("_gt_key")


def total_before(df: DataFrame, order: list[str], value: str, out_col: str) -> DataFrame:
    """Store ``df`` with the sum of ``value`` over all rows before each in ``order``, NULLs first (0 for the first).

    ``order`` must tell all rows apart. Ranges of rows are added up apart from each other; only
    their totals, one row for each range, come together.
    """
    ranged = df.repartitionByRange(*[ascending(c) for c in order]).withColumn("_tb_part", F.spark_partition_id())
    tagged = stored(ranged, "totals")
    earlier = Window.orderBy("_tb_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy("_tb_part").agg(F.sum(value).alias("_tb_sum"))
    carried = parts.select("_tb_part", F.coalesce(F.sum("_tb_sum").over(earlier), F.lit(0)).alias("_tb_carry"))
    inside = Window.partitionBy("_tb_part").orderBy(*[ascending(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_tb_carry")
    summed = stored(tagged.join(F.broadcast(carried), "_tb_part").withColumn(out_col, total).drop("_tb_part", "_tb_carry"), "totals")
    discard(tagged)
    return summed


def prefix_max_before(df: DataFrame, key: str, value: str, out_col: str) -> DataFrame:
    """For each row, the largest ``value`` among rows with a strictly smaller ``key`` (NULL if none).

    Runs as a distributed scan: keys are collapsed, range-partitioned and
    stored; each partition's maximum (one row per partition) is turned
    into a running maximum of earlier partitions and broadcast back, and rows
    combine it with the running maximum of earlier keys inside their partition.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias("_pm_v"))
    per_key = stored(per_key, "maxima")
    ranged = per_key.repartitionByRange(range_count(per_key), F.col(key).asc()).withColumn("_pm_part", F.spark_partition_id())
    tagged = stored(ranged, "maxima")
    discard(per_key)
    part_max = tagged.groupBy("_pm_part").agg(F.max("_pm_v").alias("_pm_pv"))
    earlier_parts = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_pm_part", F.max("_pm_pv").over(earlier_parts).alias("_pm_carry"))
    inside = Window.partitionBy("_pm_part").orderBy(F.col(key).asc()).rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        tagged.withColumn("_pm_in", F.max("_pm_v").over(inside))
        .join(F.broadcast(carried), "_pm_part")
        .select(key, F.greatest(F.col("_pm_in"), F.col("_pm_carry")).alias(out_col))
    )
    return df.join(scanned, key, "left")
