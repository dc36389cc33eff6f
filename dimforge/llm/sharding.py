"""Shards of a data set on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring, and every key belongs to the next point
clockwise from its hash. A shard takes keys up to its capacity; the keys beyond it go on
clockwise to the next point whose shard has room. Loads are therefore bounded, while most keys
stay where plain consistent hashing puts them and keep that place when shards are added.

The ring is cut into cells. Spark counts the keys of each cell; from these counts alone, a
table of fixed size, follows which stretch of a cell's keys goes to which shard. Keys are then
numbered inside their cell, so neither a shard nor the whole table passes through one task.
"""

from __future__ import annotations

from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
VIRTUAL_NODES = 128


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    places = ((xxhash.xxh64_intdigest(f"{s}/{r}"), s) for s in range(shards) for r in range(per_shard))
    return [(place >> (64 - CELL_BITS), shard) for place, shard in sorted(places)]


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many keys each shard may hold: without slack these add up to all keys and differ by one at most."""
    if slack > 0:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def place_cells(cells: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Stretches of keys as (cell, first key, key after the last, shard, first slot).

    First every node takes the keys between it and the node before it, then what found no room
    goes on clockwise.
    """
    room, held = list(room), defaultdict(int)
    stretches: list[tuple[int, int, int, int, int]] = []

    def take(shard: int, waiting: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        left = []
        for cell, first, end in waiting:
            taken = min(room[shard], end - first)
            if taken:
                stretches.append((cell, first, first + taken, shard, held[shard]))
                room[shard] -= taken
                held[shard] += taken
            if first + taken < end:
                left.append((cell, first + taken, end))
        return left

    homes: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    node = 0
    for cell in sorted(cells):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        homes[node % len(nodes)].append((cell, 0, cells[cell]))
    over = {k: take(nodes[k][1], homes[k]) for k in sorted(homes)}
    waiting: list[tuple[int, int, int]] = []
    for k in [*range(len(nodes)), *range(len(nodes))]:
        waiting = take(nodes[k][1], waiting) if waiting else waiting
        waiting += over.pop(k, [])
    return stretches


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0, per_shard: int = VIRTUAL_NODES
) -> DataFrame:
    """``docs`` with its shard and slot, counted from 0 without gaps in each shard.

    No shard holds more than (1 + ``slack``) times the mean number of rows, rounded up; without
    slack, sizes differ by one row at most. Keys should be unique: repeated and null keys are
    placed like any others, but all of one key's rows meet in one cell. Columns of ``docs``
    named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    placed = docs.withColumn("_hash", F.xxhash64(F.col(key))).withColumn(
        "_cell", F.shiftrightunsigned("_hash", 64 - CELL_BITS).cast("int")
    )
    cells = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    stretches = place_cells(cells, virtual_nodes(shards, per_shard), capacities(sum(cells.values()), shards, slack))
    table = docs.sparkSession.createDataFrame(
        stretches, "_cell int, _first bigint, _end bigint, shard int, _slot bigint"
    )
    others = [F.col(c) for c in docs.columns if c != key]
    within = Window.partitionBy("_cell").orderBy("_hash", key, *others)
    ranked = placed.withColumn("_rank", F.row_number().over(within) - 1)
    fits = (ranked["_cell"] == table["_cell"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    slot = (F.col("_slot") + F.col("_rank") - F.col("_first")).cast("bigint")
    return ranked.join(table, fits).select(*[docs[c] for c in docs.columns], "shard", slot.alias("slot"))
