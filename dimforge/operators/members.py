"""Dimension membership: which rows become members and which member a row points at.

``first_seen_candidates`` keeps the attributes of the first row per natural key
(partial aggregation, so a hot key is combined map-side). ``lookup_id`` resolves
surrogate keys with plain equi-joins; AQE broadcasts small sides by their real
size and splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_seen_candidates(
    events: DataFrame,
    key: list[str],
    attrs: list[str],
    order: list[str],
    admit: Column | None = None,
) -> DataFrame:
    """One row per distinct ``key`` (NULL parts equal) with the attributes of its first event.

    Output: key columns, attribute columns and ``first_<order>`` columns, not numbered.
    """
    rows = events.where(admit) if admit is not None else events
    position = F.struct(*[F.col(c) for c in order])
    carried = [c for c in attrs if c not in key]
    aggs = [F.min(position).alias("_first")]
    if carried:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in carried]), position).alias("_attrs"))
    grouped = rows.groupBy(*key).agg(*aggs)
    return grouped.select(
        *key,
        *[F.col(f"_attrs.{c}").alias(c) for c in carried],
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order],
    )


def lookup_id(
    rows: DataFrame,
    members: DataFrame,
    pairs: list[tuple[str, str]],
    out_col: str,
    null_safe: bool = False,
    id_col: str = "id",
) -> DataFrame:
    """Left-join ``members`` on (row column, member column) pairs and add the member id as ``out_col``.

    With ``null_safe`` NULL parts match NULL parts; otherwise a NULL never matches.
    Several matching members multiply the row.
    """
    right = members.select(
        *[F.col(m).alias(f"_lk{i}") for i, (_, m) in enumerate(pairs)], F.col(id_col).alias(out_col)
    )
    conds = []
    for i, (r, _) in enumerate(pairs):
        left, other = F.col(r), F.col(f"_lk{i}")
        conds.append(left.eqNullSafe(other) if null_safe else left == other)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return rows.join(right, cond, "left").drop(*[f"_lk{i}" for i in range(len(pairs))])


def smallest_ids(members: DataFrame, pairs: list[tuple[str, str]], id_col: str = "id") -> DataFrame:
    """The smallest member id per key (pre-aggregated, one row per key)."""
    keys = [m for _, m in pairs]
    return members.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def new_members(candidates: DataFrame, stored: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Candidates whose key (candidate column, stored column) is not yet stored; keys compared exactly."""
    right = stored.select(*[F.col(s).alias(f"_nm{i}") for i, (_, s) in enumerate(pairs)]).distinct()
    cond = None
    for i, (c, _) in enumerate(pairs):
        term = F.col(c).eqNullSafe(F.col(f"_nm{i}"))
        cond = term if cond is None else cond & term
    return candidates.join(right, cond, "left_anti")
