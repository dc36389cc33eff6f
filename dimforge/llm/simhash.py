"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Documents whose
fingerprints differ in at most ``max_distance`` bits are linked, and chains of
links make one group.

Fingerprints within the distance agree on some of any ``max_distance + n`` blocks of
bits, at least n. Every fingerprint therefore goes to one shard for each choice of n
blocks, and each linked pair meets in a shard. A shard is small; its BK-tree holds the
fingerprints by their distance from the parent and is searched along the edges that the
triangle inequality allows. Shards beyond a size are dealt out as pairs of parts, so no
task gets an unbounded group and no pair is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.session import stored

SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_UNSIGNED = (1 << 64) - 1
# Shingles hashed at a time, to bound the memory that a very long text needs.
_SHINGLES_AT_ONCE = 1 << 16
# Fingerprints in one part of a shard.
PART_SIZE = 1024
# Blocks on which the fingerprints of a shard agree: 27 bits at a distance of 4.
SHARED_BLOCKS = 3


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer; 0 without any word.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    ends = ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[i:j], SEED) for i, j in spans])
        columns = np.frombuffer(digests, np.uint8).reshape(-1, 8)[:, ::-1]
        votes += np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64))

    return fingerprints(F.col(text))


class BKTree:
    """Integers by Hamming distance: a child hangs on the edge that names its distance from the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while distance := (node ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        waiting = [self.root] if self.root else []
        while waiting:
            node, children = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            waiting += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def linked_roots(values: list[int], radius: int) -> list[int]:
    """For each fingerprint, one that stands for all those it is linked with in this list."""
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree = BKTree()
    for v in parent:
        for near in tree.within(v & _UNSIGNED, radius):
            near = near - (1 << 64) if near >> 63 else near
            parent[root(near)] = root(v)
        tree.add(v & _UNSIGNED)
    return [root(v) for v in values]


def shard_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Bit masks, one for each choice of blocks on which two near fingerprints may agree."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(64), max_distance + shared_blocks)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, shared_blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_distance`` bits of each other, directly or by others.

    ``fingerprints`` has one column, ``fingerprint``, of distinct integers.
    """
    masks = shard_masks(max_distance, SHARED_BLOCKS)
    shards = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(masks)
        ]
    )
    dealt = fingerprints.select("fingerprint", F.inline(shards))
    sizes = dealt.groupBy("mask", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_SIZE)
    # Many near copies make many shards: more than the driver could gather for a broadcast.
    groups = (
        dealt.join(sizes.hint("merge"), ["mask", "bits"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .groupBy("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    @F.pandas_udf("array<bigint>")
    def roots(members: pd.Series) -> pd.Series:
        return pd.Series([linked_roots(m.tolist(), max_distance) for m in members])

    pairs = groups.select("members", roots("members").alias("roots")).select(F.inline(F.arrays_zip("members", "roots")))
    return pairs.toDF("a", "b").where("a != b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, fingerprint (16 hex digits) and component_id, the smallest id in the group, for every document.

    Texts that are null, empty or without words all have fingerprint 0 and are linked like any
    others. Rows with a null id are kept; their group's component_id comes from its other rows.
    """
    prints = stored(docs.select(F.col(id_col), fingerprint(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    stars = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(stars, distinct.fingerprint == stars.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
