"""Passages of benchmark items inside documents.

A document is compared with an item through windows of the item's size. Of all windows, only
those can be similar enough that share one of a few chosen word shingles with an item, so the
rest is passed over without a loss. The windows left get SimHash fingerprints. Fingerprints
within a radius agree on at least one block of bits, so an index on every block finds all item
fingerprints within the radius. An exact similarity of weighted shingles then decides.

Everything runs as Spark expressions; document texts are never shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two windows at the least similarity differ in about 10 of 64 bits; 20 leaves out fewer than one in a thousand of them.
RADIUS = 20
# Bits of the filter for each chosen shingle, and their greatest number.
_BITS_PER_SHINGLE = 4096
_MOST_BITS = 1 << 26


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of ``SHINGLE_WORDS`` words of a text, in order; words are letters and digits in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    starts = lambda w: F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
    hashed = lambda w: F.transform(starts(w), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE_WORDS)]))
    found = F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, hashed(w)))
    return F.coalesce(F.get(found, F.lit(0)), F.array().cast("array<bigint>"))


def simhash(shingles: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority vote of the shingles' bits."""
    votes = lambda bit: F.aggregate(
        shingles, F.lit(0), lambda n, h: n + F.call_function("shiftright", h, bit).bitwiseAND(F.lit(1)).cast("int")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("bigint"),
        lambda value, bit: F.when(
            votes(bit) * 2 > F.size(shingles), value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
        ).otherwise(value),
    )


def _repeated(shingles: Column) -> Column:
    """The different shingles that occur more than once."""
    found = F.transform(F.array(F.array_sort(shingles)), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))
    return F.get(found, F.lit(0))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of shingles over all occurrences: the sum of smaller counts by the sum of larger ones."""
    count = lambda within, x: F.size(F.filter(within, lambda y: y == x))
    more = F.aggregate(F.array_intersect(_repeated(a), _repeated(b)), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)) - 1)
    shared = F.size(F.array_intersect(a, b)) + more
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column) -> Column:
    """Each of ``RADIUS`` + 1 blocks of bits with its number."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    bits = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    return F.array(*[F.struct(F.lit(i).alias("block"), b.alias("bits")) for i, b in enumerate(bits)])


def _missing(size: Column) -> Column:
    """How many of an item's shingles a window may lack at the least similarity; the most are lacking where a short document ends."""
    return F.floor(size * (1 - SIMILARITY) + 1e-9).cast("int")


def _may_be_similar(window: Column, shingles: Column) -> Column:
    """False only where so many of an item's shingles are not in the window that the similarity can't reach the least one."""
    lacking = F.size(F.array_except(shingles, window))
    return F.size(shingles) - lacking >= SIMILARITY * (F.size(window) + lacking) - 1e-9


def _starts(shingles: Column, item: Column, first: Column, last: Column) -> Column:
    """Where windows of the item's size begin that hold enough of its shingles, if they hold a place from ``first`` to ``last``.

    Of the places with a shingle of the item, a window must hold ``least``. Those that begin after one such place and up to the next
    hold enough if the place that comes ``least`` - 1 after the next is inside them. So no place is looked at twice.
    """
    size, length = F.size(item), F.size(shingles)
    window = F.least(size, length)
    least = F.ceil((window + size) * SIMILARITY / (1 + SIMILARITY) - 1e-9).cast("int")
    region = F.sequence(F.greatest(first - size + 1, F.lit(0)), F.least(last + size, length) - 1)
    places = F.filter(region, lambda i: F.array_contains(item, F.get(shingles, i)))

    def after(found: Column, place: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(found, i - 1) + 1).otherwise(F.lit(0))
        begin, end = F.greatest(before, F.get(found, i + least - 1) - window + 1), F.least(place, length - window)
        return F.when(F.get(found, i + least - 1).isNotNull() & (begin <= end), F.sequence(begin, F.greatest(begin, end)))

    starts = F.transform(F.array(places), lambda found: F.flatten(F.array_compact(F.transform(found, lambda p, i: after(found, p, i)))))
    return F.get(starts, F.lit(0))


def _filter(anchors: DataFrame):
    """A test of a shingle's hash that every anchor passes, and few other shingles do.

    Its bits, at most 8 MB of them, stand in the plan as a literal.
    """
    bits = 1 << 16
    while bits < min(_MOST_BITS, anchors.count() * _BITS_PER_SHINGLE):
        bits *= 2
    word = lambda h: F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(bits // 64 - 1)).cast("int")
    mask = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(F.lit(63)).cast("int"))
    table = [0] * (bits // 64)
    for row in anchors.groupBy(word(F.col("shingle")).alias("word")).agg(F.bit_or(mask(F.col("shingle"))).alias("bits")).collect():
        table[row["word"]] = row["bits"]
    literal = F.from_json(F.lit(json.dumps(table)), "array<bigint>")
    return lambda h: F.get(literal, word(h)).bitwiseAND(mask(h)) != 0


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold a passage like a benchmark item: ``id_col``, ``item_col``, first_word, words and similarity.

    One row for each document and item, with the most similar window, the earliest of equal ones;
    first_word counts words from 0. Similarity is at least ``SIMILARITY``. Null and empty texts and those of fewer than ``SHINGLE_WORDS`` words hold no
    passage, and items that short are found nowhere. Repeated rows give one result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), shingle_hashes(F.col(text_col)).alias("shingles"))
    items = items.where(F.size("shingles") > 0).distinct().withColumn("size", F.size("shingles"))
    items = stored(items.withColumn("row", F.monotonically_increasing_id()), "items")
    # A similar window lacks so few shingles that it has at least one of these.
    chosen = F.slice(F.array_sort("shingles"), F.lit(1), _missing(F.col("size")) + 1)
    anchors = stored(items.select(F.col("row").alias("item_row"), F.explode(chosen).alias("shingle")).distinct(), "anchors")
    passes = _filter(anchors)

    shingles = docs.select(F.col(id_col).alias("doc"), shingle_hashes(F.col(text_col)).alias("shingles"))
    spots = F.filter(F.transform("shingles", lambda h, i: F.when(passes(h), F.struct(h.alias("shingle"), i.alias("at")))), lambda x: x.isNotNull())
    candidates = shingles.withColumn("spots", spots).where(F.size("spots") > 0)
    candidates = stored(candidates.withColumn("doc_row", F.monotonically_increasing_id()), "candidates")
    # All hits of an item in a document are looked at together.
    hits = candidates.select("doc_row", F.inline("spots")).join(anchors, "shingle")
    ranges = hits.groupBy("doc_row", "item_row").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    pairs = candidates.select("doc_row", "doc", "shingles").join(ranges, "doc_row").join(
        items.select(F.col("row").alias("item_row"), "size", F.col("shingles").alias("item_shingles")), "item_row"
    )
    window = lambda start: F.slice("shingles", start + 1, F.col("size"))
    placed = pairs.withColumn("start", F.explode(_starts(F.col("shingles"), F.col("item_shingles"), F.col("first"), F.col("last"))))
    placed = placed.select("doc", "size", "start", window(F.col("start")).alias("window"), "item_shingles")
    windows = placed.where(_may_be_similar(F.col("window"), F.col("item_shingles"))).select("doc", "size", "start", "window").distinct()
    windows = stored(windows, "windows")

    # Copies of a passage have equal windows: each is looked up once, and only fingerprints go through the index.
    contents = stored(windows.select("size", "window").distinct().withColumn("print", simhash(F.col("window"))), "contents")
    listed = stored(items.select("item", "size", "shingles", simhash(F.col("shingles")).alias("item_print")), "item-prints")
    near = (
        contents.select("size", "print").distinct().select("size", "print", F.inline(_blocks(F.col("print"))))
        .join(listed.select("size", "item_print").distinct().select("size", "item_print", F.inline(_blocks(F.col("item_print")))), ["size", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("size", "print", "item_print")
        .distinct()
    )
    compared = contents.join(near, ["size", "print"]).join(listed, ["size", "item_print"])
    similar = compared.withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles"))).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct("start", "size", "similarity"), F.struct("similarity", -F.col("start")))
    return (
        windows.join(similar.select("size", "window", "item", "similarity"), ["size", "window"])
        .groupBy("doc", "item")
        .agg(best.alias("best"))
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias(item_col),
            F.col("best.start").alias("first_word"),
            (F.col("best.size") + SHINGLE_WORDS - 1).alias("words"),
            F.col("best.similarity").alias("similarity"),
        )
    )
