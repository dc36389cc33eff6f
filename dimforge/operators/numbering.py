"""Dense, deterministic numbering of a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the table is range-partitioned on the requested order, and each row takes
its position inside its range from ``monotonically_increasing_id``, whose upper
bits are the partition index. The rows are stored with these positions, so that
they and the counts per range stay the same however often they are read; running
totals of the counts, one row per range, then turn positions into numbers. Rows
tied on the whole order are told apart by where they stood in the input, so a hot
key is still spread over ranges. The number of ranges grows with the rows.

Rows known to differ in the order (groups, distinct rows) need no such help: with
``unique`` they are sorted straight from the shuffle that formed them and stored
only once, in as many ranges as the session's shuffles have partitions.

Callers select the columns they need first: all columns are sorted and stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import discard, stored

_POS_BITS = 33
ROWS_PER_RANGE = 1_000_000


def ascending(name: str) -> Column:
    """Ascending order with NULLs first."""
    return F.col(name).asc_nulls_first()


def descending(name: str) -> Column:
    """Descending order with NULLs last."""
    return F.col(name).desc_nulls_last()


def _as_order(item: Column | str) -> Column:
    return ascending(item) if isinstance(item, str) else item


def range_count(table: DataFrame) -> int:
    """Ranges to split a stored table into for sorting: at least one for each core."""
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // ROWS_PER_RANGE + 1)


def _sorted_with_ties(source: DataFrame, keys: list[Column]) -> DataFrame:
    """A stored table in ranges of ``keys``, tied rows in the order of the table."""
    keys = [*keys, F.col("_dense_tie").asc()]
    tied = source.withColumn("_dense_tie", F.monotonically_increasing_id())
    return tied.repartitionByRange(range_count(source), *keys).sortWithinPartitions(*keys).drop("_dense_tie")


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str, start: int = 1, unique: bool = False) -> DataFrame:
    """Append ``id_col`` = start, start+1, ... following ``order`` (strings mean ascending, NULLs first).

    Set ``unique`` if no two rows are equal in the whole order.
    """
    keys = [_as_order(o) for o in order]
    source = None if unique else stored(df, "unnumbered")
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if unique else _sorted_with_ties(source, keys)
    tagged = stored(ranged.withColumn("_dense_pos", F.monotonically_increasing_id()), "numbered")
    if source is not None:
        discard(source)
    part = F.shiftright(F.col("_dense_pos"), _POS_BITS).alias("_dense_part")
    index = F.col("_dense_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    before = Window.orderBy("_dense_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(part).count().select("_dense_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_dense_off"))
    # The offsets have one row for each range.
    return (
        tagged.select("*", part)
        .join(F.broadcast(offsets), "_dense_part")
        .withColumn(id_col, (F.lit(start) + F.col("_dense_off") + index).cast("bigint"))
        .drop("_dense_part", "_dense_off", "_dense_pos")
    )


def global_rank(df: DataFrame, order: list[Column | str], rank_col: str) -> DataFrame:
    """Rank rows 1..N over the whole table as an int column; ``order`` must be a total order."""
    ranked = dense_ids(df, order, rank_col, start=1, unique=True)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def dense_ids_per_group(
    df: DataFrame, group: str, order: list[Column | str], id_col: str, starts: dict | None = None, unique: bool = False
) -> DataFrame:
    """Number rows ``starts[group]`` (default 1) upward within each group, in one numbering pass.

    All groups are numbered together on (group, order); each group's smallest
    number then shifts its rows to its own start. Rows with a NULL group form a
    group of their own. Set ``unique`` if no two rows of a group are equal in the order.
    """
    numbered = dense_ids(df, [ascending(group), *order], "_dpg_id", start=0, unique=unique)
    begin = F.lit(1)
    if starts:
        begin = F.coalesce(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[F.col("_dpg_group")], begin)
    shifts = numbered.groupBy(F.col(group).alias("_dpg_group")).agg(F.min("_dpg_id").alias("_dpg_first"))
    shifts = shifts.select("_dpg_group", (begin - F.col("_dpg_first")).alias("_dpg_shift"))
    return (
        numbered.join(shifts, F.col(group).eqNullSafe(F.col("_dpg_group")))
        .withColumn(id_col, (F.col("_dpg_id") + F.col("_dpg_shift")).cast("bigint"))
        .drop("_dpg_id", "_dpg_group", "_dpg_shift")
    )
