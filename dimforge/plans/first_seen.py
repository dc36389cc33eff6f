"""The first-seen snowflake: one member per natural key within a file, the first event wins.

Input is a table of events (decoded messages, or cleansed staged rows) with the
50 export columns, ``source_file`` and one or more order columns that define
"first". Members are never updated: later events with the same key only point
at the existing member. An event that fails a dimension's admission rule gets a
NULL key there and still produces a fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.members import first_seen_candidates, lookup_id, new_members
from dimforge.operators.numbering import dense_ids, dense_ids_per_group
from dimforge.schema import CUSTOMER_ATTRS, PET_SOURCE, PRODUCT_ATTRS, SELLER_ATTRS, STORE_ATTRS, SUPPLIER_ATTRS

# Arrival order of the message feed.
FEED_ORDER = ["topic_partition", "msg_offset"]
# Arrival order of staged rows replayed as events.
STAGED_ORDER = ["loaded_at", "source_file", "id"]


@dataclass(frozen=True)
class MemberRule:
    """How one dimension recognises its members among events."""

    table: str
    key: list[str]
    attrs: list[str]
    admit: Column
    null_safe: bool = False
    renames: dict[str, str] = field(default_factory=dict)


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def member_rules() -> list[MemberRule]:
    """The seven dimensions of the pet-shop snowflake, pet first so customers can point at it."""
    return [
        MemberRule(
            "dim_pet",
            key=PET_SOURCE + ["source_file"],
            attrs=[],
            admit=F.col(PET_SOURCE[0]).isNotNull() | F.col(PET_SOURCE[1]).isNotNull() | F.col(PET_SOURCE[2]).isNotNull(),
            null_safe=True,
            renames={"customer_pet_type": "pet_type", "customer_pet_name": "pet_name", "customer_pet_breed": "pet_breed"},
        ),
        MemberRule(
            "dim_customer",
            key=["sale_customer_id", "source_file"],
            attrs=CUSTOMER_ATTRS + PET_SOURCE,
            admit=_both("sale_customer_id", "source_file"),
            renames={"sale_customer_id": "source_id"},
        ),
        MemberRule(
            "dim_seller",
            key=["sale_seller_id", "source_file"],
            attrs=SELLER_ATTRS,
            admit=_both("sale_seller_id", "source_file"),
            renames={"sale_seller_id": "source_id"},
        ),
        MemberRule(
            "dim_supplier",
            key=["supplier_email", "source_file"],
            attrs=SUPPLIER_ATTRS,
            admit=_both("supplier_email", "source_file"),
        ),
        MemberRule(
            "dim_store",
            key=["store_email", "source_file"],
            attrs=STORE_ATTRS,
            admit=_both("store_email", "source_file"),
        ),
        MemberRule(
            "dim_category",
            key=["pet_category", "source_file"],
            attrs=[],
            admit=F.col("pet_category").isNotNull(),
            null_safe=True,
            renames={"pet_category": "category"},
        ),
        MemberRule(
            "dim_product",
            key=["sale_product_id", "source_file"],
            attrs=PRODUCT_ATTRS,
            admit=_both("sale_product_id", "source_file"),
            renames={"sale_product_id": "source_id"},
        ),
    ]


# Output columns of each table, in order.
DIM_COLUMNS = {
    "dim_pet": ["id", "pet_type", "pet_name", "pet_breed", "source_file"],
    "dim_customer": ["id", *CUSTOMER_ATTRS, "pet_id", "source_id", "source_file"],
    "dim_seller": ["id", *SELLER_ATTRS, "source_id", "source_file"],
    "dim_supplier": ["id", *SUPPLIER_ATTRS, "source_file"],
    "dim_store": ["id", *STORE_ATTRS, "source_file"],
    "dim_category": ["id", "category", "source_file"],
    "dim_product": ["id", *PRODUCT_ATTRS, "source_id", "source_file"],
}
FACT_COLUMNS = [
    "id", "sale_date", "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "category_id",
    "sale_quantity", "sale_total_price", "source_file",
]
# Fact key column and the dimension it resolves against.
FACT_LOOKUPS = [
    ("customer_id", "dim_customer"),
    ("seller_id", "dim_seller"),
    ("product_id", "dim_product"),
    ("store_id", "dim_store"),
    ("supplier_id", "dim_supplier"),
    ("category_id", "dim_category"),
]


def number_events(events: DataFrame, order: list[str]) -> DataFrame:
    """Give every event its fact id in arrival order and materialise the numbered events once."""
    return dense_ids(events, order, "_event_id")


def resolve_members(
    numbered: DataFrame,
    starts: dict[str, int] | None = None,
    stored: dict[str, DataFrame] | None = None,
    tables: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Build the dimensions in ``tables`` (all seven by default, parents included) from numbered events; new ids start at ``starts[table]`` (default 1).

    "First" is the event number, so members are numbered in order of their first
    event. A member is identified by its first event, so all seven dimensions are
    numbered together in one pass over (table, first event). With ``stored``
    members (earlier micro-batches), only unseen keys become members and the
    result holds just those; customers may point at stored pets.
    """
    rules = [r for r in member_rules() if tables is None or r.table in tables]
    candidates = {}
    for rule in rules:
        found = first_seen_candidates(numbered, rule.key, rule.attrs, ["_event_id"], admit=rule.admit)
        if stored is not None:
            pairs, null_safe = _key_pairs(rule.table)
            found = new_members(found, stored[rule.table], pairs)
        candidates[rule.table] = found
    firsts = None
    for table, frame in candidates.items():
        part = frame.select(F.lit(table).alias("_table"), F.col("first__event_id"))
        firsts = part if firsts is None else firsts.unionByName(part)
    ids = dense_ids_per_group(firsts, "_table", ["first__event_id"], "id", starts, unique=True)
    dims: dict[str, DataFrame] = {}
    for rule in rules:
        mine = ids.where(F.col("_table") == F.lit(rule.table)).drop("_table")
        members = candidates[rule.table].join(mine, "first__event_id")
        if rule.table == "dim_customer":
            pets = dims["dim_pet"] if stored is None else stored["dim_pet"].select(*DIM_COLUMNS["dim_pet"]).unionByName(dims["dim_pet"])
            members = lookup_id(
                members,
                pets,
                [(c, r) for c, r in zip(PET_SOURCE + ["source_file"], ["pet_type", "pet_name", "pet_breed", "source_file"])],
                "pet_id",
                null_safe=True,
            )
        for old, new in rule.renames.items():
            members = members.withColumnRenamed(old, new)
        dims[rule.table] = members.select(*DIM_COLUMNS[rule.table])
    return dims


def _key_pairs(table: str) -> tuple[list[tuple[str, str]], bool]:
    rule = next(r for r in member_rules() if r.table == table)
    return [(k, rule.renames.get(k, k)) for k in rule.key], rule.null_safe


def resolve_facts(numbered: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact per event with the six dimension ids, NULL where the event was not admitted."""
    facts = numbered
    for fk, table in FACT_LOOKUPS:
        pairs, null_safe = _key_pairs(table)
        facts = lookup_id(facts, dims[table], pairs, fk, null_safe=null_safe)
    return facts.drop("id").withColumnRenamed("_event_id", "id").select(*FACT_COLUMNS)


def build_first_seen(events: DataFrame, order: list[str]) -> dict[str, DataFrame]:
    """All eight tables of the first-seen snowflake, keyed by table name."""
    return first_seen_tables(number_events(events, order))


def first_seen_tables(numbered: DataFrame) -> dict[str, DataFrame]:
    """All eight tables from events that have their ``_event_id``."""
    dims = resolve_members(numbered)
    dims["fact_sale"] = resolve_facts(numbered, dims)
    return dims


def build_dimension(events: DataFrame, order: list[str], table: str) -> DataFrame:
    """One dimension of the first-seen snowflake, with only the parent it points at."""
    parents = ["dim_pet"] if table == "dim_customer" else []
    return resolve_members(number_events(events, order), tables=[*parents, table])[table]


def build_facts(events: DataFrame, order: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The facts of the first-seen snowflake, and the id and natural key of every member they point at.

    Only keys and measures are numbered and stored, not the members' attributes; the ids are those of
    the whole build.
    """
    rules = [r for r in member_rules() if r.table in dict(FACT_LOOKUPS).values()]
    measures = ["source_file", "sale_date", "sale_quantity", "sale_total_price"]
    numbered = number_events(events.select(*dict.fromkeys([*order, *measures, *[k for r in rules for k in r.key]])), order)
    firsts = None
    for rule in rules:
        found = numbered.where(rule.admit).groupBy(*rule.key).agg(F.min("_event_id").alias("_first"))
        keys = F.struct(*[F.col(k).cast("string").alias(f"k{i}") for i, k in enumerate(rule.key)])
        part = found.select(F.lit(rule.table).alias("_table"), "_first", keys.alias("_key"))
        firsts = part if firsts is None else firsts.unionByName(part)
    ids = dense_ids_per_group(firsts, "_table", ["_first"], "id", unique=True)
    members = {}
    for rule in rules:
        keys = [F.col(f"_key.k{i}").cast(numbered.schema[k].dataType).alias(rule.renames.get(k, k)) for i, k in enumerate(rule.key)]
        members[rule.table] = ids.where(F.col("_table") == rule.table).select("id", *keys)
    return resolve_facts(numbered, members), members


def facts_with_natural_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace each fact's surrogate ids by the natural key of the referenced member."""
    spec = [
        ("customer_id", "dim_customer", "source_id", "customer_source_id"),
        ("seller_id", "dim_seller", "source_id", "seller_source_id"),
        ("product_id", "dim_product", "source_id", "product_source_id"),
        ("store_id", "dim_store", "store_email", "store_email"),
        ("supplier_id", "dim_supplier", "supplier_email", "supplier_email"),
        ("category_id", "dim_category", "category", "category"),
    ]
    out = fact
    for fk, table, natural, name in spec:
        right = dims[table].select(F.col("id").alias(f"_{fk}"), F.col(natural).alias(name))
        out = out.join(right, F.col(fk) == F.col(f"_{fk}"), "left").drop(f"_{fk}")
    return out.select(
        "source_file", "sale_date", "sale_quantity", "sale_total_price",
        "customer_source_id", "seller_source_id", "product_source_id", "store_email", "supplier_email", "category",
    )
