"""Phrases whose words occur together more often than their parts would suggest.

Words, then pairs, then longer phrases are counted level by level: a phrase is a frequent phrase
with one more frequent word after it. At each level both are numbered by frequency, so that what
is common has low numbers, and the plane of all pairs of numbers is cut into square tiles. Where
many pairs fall into a tile, its cells are counted by direct address in a dense array; elsewhere
they are sorted and counted. Phrases found frequent are numbered again for the next level.

Texts are taken in blocks of bounded size, each turned into numbers once. Most tiles hold few
cells of a block, so tiles are dealt into areas, and a block has one row for each area. The areas
of all blocks are added up in rounds of at most ``ADDED_AT_ONCE``, so an area that every block
fills is no more work than any other. To learn the numbers of its phrases, a block sends its cells
past the numbers of each area; no vocabulary has to fit into a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.numbering import dense_ids_per_group
from dimforge.session import discard, stored

UNDETERMINED = "und"
# Words in a block of texts.
BLOCK_WORDS = 400_000
# Numbers on each side of a tile, and occurrences from which its cells are counted in a dense array.
TILE_SIDE = 1024
DENSE_FROM = TILE_SIDE * TILE_SIDE // 16
ADDED_AT_ONCE = 64
# Areas that tiles are dealt into: at least so many, and more once each would hold the cells of many blocks.
AREAS = 64
AREA_BLOCKS = 32
# By how many areas the tiles of a row are shifted from those of the row before.
AREA_STEP = 7
# Blocks that learn the numbers of an area's phrases in one task.
TAUGHT_AT_ONCE = 512
# Cells of one area that a task holds before it adds them up.
HELD_CELLS = 2 * TILE_SIDE * TILE_SIDE
# Bytes handed to Python at once: blocks and tiles are large rows.
BATCH_BYTES = 4 << 20
# A cell is one number: that of a phrase, then in the lower bits that of the word after it.
_COLUMN_BITS = 32
_COLUMN = (1 << _COLUMN_BITS) - 1
# A-Z in lower case, tabs as spaces, and signs and line breaks that end a piece of text as line breaks.
_SIGNS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9)
_SEQUENCES = "block bigint, lang string, words array<binary>, counts array<bigint>, places binary"
_SPANS = "block bigint, lang string, words binary, phrases binary"
_TILES = "lang string, area int, part bigint, first binary, next binary, counts binary"
_AREA_NUMBERS = "lang string, area int, first binary, next binary, numbers binary"
_BLOCK_NUMBERS = "of bigint, first binary, next binary, numbers binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Integers from -1 on, each in as few bytes as the greatest needs; the first byte tells how many."""
    width = next(w for w in (1, 2, 4, 8) if int(numbers.max(initial=0)) < 1 << (8 * w - 1))
    return bytes([width]) + numbers.astype(f"<i{width}").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64)


def _packed_cells(cells: np.ndarray) -> tuple[bytes, bytes]:
    """The rows, by their distances, and the columns of ascending cells."""
    return _packed(np.diff(cells >> _COLUMN_BITS, prepend=0)), _packed(cells & _COLUMN)


def _unpacked_cells(first: bytes, following: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(first)) << _COLUMN_BITS | _unpacked(following)


def word_sequences(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of texts of one language: different words with their counts, and the number of the word at every place, -1 between pieces."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        sizes: dict[str, int] = defaultdict(int)
        part = number = 0

        def block(lang: str) -> pd.DataFrame:
            nonlocal number
            known, places = open_blocks.pop(lang)
            found, row = np.concatenate(places), (part << 24) + number
            number += 1
            sizes.pop(lang)
            counts = np.bincount(found[found >= 0], minlength=len(known) - 2)
            return pd.DataFrame([(row, lang, list(known)[2:], counts, found.tobytes())], columns=["block", "lang", "words", "counts", "places"])

        for batch in batches:
            for part, lang, text in zip(batch["part"], batch["lang"], batch["text"]):
                if lang not in open_blocks:
                    known = defaultdict(count().__next__)
                    known[b""], known[b"\n"]
                    open_blocks[lang] = known, []
                known, places = open_blocks[lang]
                parts = text.encode().lower().translate(_SIGNS).replace(b"\n", b" \n ").split(b" ") + [b"\n"]
                found = np.fromiter(map(known.__getitem__, parts), np.int32, len(parts))
                places.append(found[found > 0] - 2)
                sizes[lang] += len(places[-1])
                if sizes[lang] >= block_words:
                    yield block(lang)
        for lang in list(open_blocks):
            yield block(lang)

    texts = docs.select(
        F.spark_partition_id().alias("part"),
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInPandas(blocks, _SEQUENCES)


def _tiles(cells: np.ndarray, side: int) -> np.ndarray:
    """The tile of each cell, numbered like a cell by its row and column."""
    return (cells >> _COLUMN_BITS) // side << _COLUMN_BITS | (cells & _COLUMN) // side


def _cells(cells: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different cells in ascending order, with how often they occur or the sum of their ``counts``."""
    tiles = _tiles(cells, TILE_SIDE)
    filled, sizes = np.unique(tiles, return_counts=True)
    found, left = [], np.ones(len(cells), bool)
    for tile in filled[sizes >= DENSE_FROM].tolist():
        inside = np.flatnonzero(tiles == tile)
        left[inside] = False
        row, column = (tile >> _COLUMN_BITS) * TILE_SIDE, (tile & _COLUMN) * TILE_SIDE
        places = ((cells[inside] >> _COLUMN_BITS) - row) * TILE_SIDE + (cells[inside] & _COLUMN) - column
        dense = np.zeros(TILE_SIDE * TILE_SIDE, np.int64)
        np.add.at(dense, places, 1 if counts is None else counts[inside])
        at = np.flatnonzero(dense)
        found.append((at // TILE_SIDE + row << _COLUMN_BITS | at % TILE_SIDE + column, dense[at]))
    if counts is None:
        found.append(np.unique(cells[left], return_counts=True))
    elif left.any():
        order = np.argsort(cells[left])
        ordered = cells[left][order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        found.append((ordered[starts], np.add.reduceat(counts[left][order], starts)))
    if len(found) == 1:
        return found[0]
    different, totals = (np.concatenate(f) for f in zip(*found))
    order = np.argsort(different)
    return different[order], totals[order]


def _neighbours(words: bytes, phrases: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a numbered phrase of ``length`` words is followed by a numbered word, and the numbers of both."""
    first, following = _unpacked(phrases or words), _unpacked(words)[length:]
    first = first[: len(following)]
    places = np.flatnonzero((first >= 0) & (following >= 0))
    return places, first[places], following[places]


def _count_tiles(length: int, areas: int, side: int):
    """Counts, area by area, how often each phrase is followed by each word in a block."""

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, lang, words, phrases in zip(*(batch[c] for c in ("block", "lang", "words", "phrases"))):
                _, first, following = _neighbours(words, phrases, length)
                cells, counts = _cells(first << _COLUMN_BITS | following)
                tile = _tiles(cells, side)
                area = ((tile >> _COLUMN_BITS) * AREA_STEP + (tile & _COLUMN)) % areas
                order = np.argsort(area, kind="stable")
                cells, counts = cells[order], counts[order]
                cuts = np.searchsorted(area[order], np.arange(areas + 1)).tolist()
                found = [(lang, a, block, *_packed_cells(cells[i:j]), _packed(counts[i:j])) for a, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
                yield pd.DataFrame(found, columns=["lang", "area", "part", "first", "next", "counts"])

    return tiles


def _add_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the rows of each area and part, which must come one after another."""
    held, size, most, key = [], 0, HELD_CELLS, None

    def total() -> tuple[np.ndarray, np.ndarray]:
        return held[0] if len(held) == 1 else _cells(*(np.concatenate(h) for h in zip(*held)))

    def row() -> tuple:
        cells, counts = total()
        return (*key, *_packed_cells(cells), _packed(counts))

    names = ["lang", "area", "part", "first", "next", "counts"]
    for batch in batches:
        rows = []
        for *this, first, following, counts in zip(*(batch[c] for c in names)):
            if this != key and held:
                rows.append(row())
                held, size, most = [], 0, HELD_CELLS
            key = this
            held.append((_unpacked_cells(first, following), _unpacked(counts)))
            size += len(held[-1][0])
            if size > most:
                held = [total()]
                size = len(held[0][0])
                most = max(HELD_CELLS, 2 * size)
        yield pd.DataFrame(rows, columns=names)
    if held:
        yield pd.DataFrame([row()], columns=names)


def _frequent_cells(min_count: int):
    """The phrases and words of each area that occur together at least ``min_count`` times."""

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, first, following, counts in zip(*(batch[c] for c in ("lang", "first", "next", "counts"))):
                cells, counts = _unpacked_cells(first, following), _unpacked(counts)
                kept = counts >= min_count
                yield pd.DataFrame({"lang": lang, "first": cells[kept] >> _COLUMN_BITS, "next": cells[kept] & _COLUMN, "n": counts[kept]})

    return frequent


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand at most ``BATCH_BYTES`` to Python at once."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def area_count(blocks: int) -> int:
    """Areas for the tiles of so many blocks: a power of two, so that it rarely changes."""
    return max(AREAS, 1 << (blocks // AREA_BLOCKS).bit_length())


def block_tiles(spans: DataFrame, length: int, areas: int) -> DataFrame:
    """Store how often each phrase of ``length`` words is followed by each word in every block."""
    return stored(spans.mapInPandas(_count_tiles(length, areas, TILE_SIDE), _TILES), "tiles")


def frequent_pairs(tiles: DataFrame, blocks: int, min_count: int) -> DataFrame:
    """lang, first, next, n: phrases, by number, with a word that follows them at least ``min_count`` times."""
    keys = ["lang", "area", "part"]
    left = blocks
    while True:
        left = -(-left // ADDED_AT_ONCE)
        tiles = (
            tiles.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(left))).repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(_add_tiles, _TILES)
        )
        if left <= 1:
            return tiles.mapInPandas(_frequent_cells(min_count), "lang string, first bigint, next bigint, n bigint")


def _numbered_words(key: tuple, sequence: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """A block's words by their numbers in the whole language, -1 for rare ones and between pieces."""
    if not len(sequence):
        return pd.DataFrame(columns=["block", "lang", "words", "phrases"])
    places = np.frombuffer(sequence["places"].iat[0], np.int32)
    numbers = np.full(max(places.max(initial=-1), known["place"].max() if len(known) else -1) + 2, -1, np.int64)
    numbers[known["place"].to_numpy(np.int64)] = known["number"]
    return pd.DataFrame([(key[0], sequence["lang"].iat[0], _packed(numbers[places]), None)], columns=["block", "lang", "words", "phrases"])


def _area_numbers(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
    """The cells of an area's numbered phrases, and their numbers."""
    cells = (pairs["first"].to_numpy() << _COLUMN_BITS) | pairs["next"].to_numpy()
    order = np.argsort(cells)
    return pd.DataFrame([(*key, *_packed_cells(cells[order]), _packed(pairs["number"].to_numpy()[order]))])


def _block_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The numbered phrases among the cells of each block; an area's numbers must come before its blocks."""
    taught = known = numbers = None
    for batch in batches:
        found = []
        for *area, block, first, following, given in zip(*(batch[c] for c in ("lang", "area", "share", "part", "first", "next", "numbers"))):
            if given is not None:
                taught, known, numbers = area, _unpacked_cells(first, following), _unpacked(given)
            elif area == taught:
                cells = _unpacked_cells(first, following)
                at = np.minimum(np.searchsorted(known, cells), len(known) - 1)
                same = known[at] == cells
                if same.any():
                    found.append((block, *_packed_cells(cells[same]), _packed(numbers[at[same]])))
        yield pd.DataFrame(found, columns=["of", "first", "next", "numbers"])


def learnt_numbers(tiles: DataFrame, pairs: DataFrame, blocks: int, areas: int) -> DataFrame:
    """of, first, next, numbers: the numbers of the frequent phrases among each block's cells.

    The numbers of an area are repeated once for every ``TAUGHT_AT_ONCE`` blocks, not for each block.
    """
    shares = max(1, -(-blocks // TAUGHT_AT_ONCE))
    tile = F.floor(F.col("first") / TILE_SIDE) * AREA_STEP + F.floor(F.col("next") / TILE_SIDE)
    numbers = pairs.groupBy("lang", (tile % areas).cast("int").alias("area")).applyInPandas(_area_numbers, _AREA_NUMBERS)
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    numbers = numbers.select("lang", "area", every, F.lit(-1).cast("bigint").alias("part"), "first", "next", "numbers")
    share = F.pmod(F.xxhash64("part"), F.lit(shares)).cast("int").alias("share")
    cells = tiles.select("lang", "area", share, "part", "first", "next", F.lit(None).cast("binary").alias("numbers"))
    keys = ["lang", "area", "share"]
    return numbers.unionByName(cells).repartition(*keys).sortWithinPartitions(*keys, "part").mapInPandas(_block_numbers, _BLOCK_NUMBERS)


def _longer_phrases(length: int):
    """A block with the numbers of phrases of one word more, -1 where none is frequent."""

    def longer(key: tuple, span: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        words = span["words"].iat[0]
        places, first, following = _neighbours(words, span["phrases"].iat[0], length)
        phrases = np.full(len(_unpacked(words)), -1, np.int64)
        if len(known):
            cells = np.concatenate([_unpacked_cells(*c) for c in zip(known["first"], known["next"])])
            order = np.argsort(cells)
            cells, numbers = cells[order], np.concatenate([_unpacked(n) for n in known["numbers"]])[order]
            wanted = first << _COLUMN_BITS | following
            at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
            same = cells[at] == wanted
            phrases[places[same]] = numbers[at[same]]
        return pd.DataFrame([(key[0], span["lang"].iat[0], words, _packed(phrases))], columns=["block", "lang", "words", "phrases"])

    return longer


def _ranked(phrases: DataFrame, *order: str) -> DataFrame:
    """``phrases``, stored with a number from 0 in each language, the most frequent first."""
    return dense_ids_per_group(phrases, "lang", [F.desc("n"), *order], "number").withColumn("number", F.col("number") - 1)


def _counted_phrases(docs: DataFrame, max_words: int, min_count: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases that no longer one covers, with the counts of all their beginnings and endings; and the words of each language."""
    sequences = stored(word_sequences(docs, block_words), "word-sequences")
    blocks = sequences.count()
    areas = area_count(blocks)
    words = sequences.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "block", "lang", "place", "word.words", "word.counts"
    )
    counted = stored(words.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    vocabulary = stored(_ranked(counted.where(F.col("n") >= min_count), "word"), "vocabulary")
    numbers = words.join(vocabulary.select("lang", F.col("word").alias("words"), "number"), ["lang", "words"]).select(F.col("block").alias("of"), "place", "number")
    spans = stored(
        sequences.select("block", "lang", "places").groupBy("block").cogroup(numbers.groupBy("of")).applyInPandas(_numbered_words, _SPANS), "spans"
    )
    discard(sequences)

    # Of every phrase: its number and count, its last words as a phrase, its text, and the counts of all its beginnings and endings.
    nothing = F.array().cast("array<bigint>")
    level = vocabulary.select(
        "lang", "number", "n", F.lit(0).cast("bigint").alias("ending"), F.col("word").cast("string").alias("phrase"), nothing.alias("starts"), nothing.alias("ends")
    )
    single, found = level.select("lang", F.col("number").alias("next"), F.col("phrase").alias("word")), None
    for length in range(1, max_words):
        tiles = block_tiles(spans, length, areas)
        pairs = frequent_pairs(tiles, blocks, min_count)
        # The longest phrases need no numbers.
        pairs = _ranked(pairs, "first", "next") if length + 1 < max_words else pairs.withColumn("number", F.lit(0).cast("bigint"))
        pairs = stored(pairs, "phrases")
        before = level.select("lang", F.col("number").alias("first"), F.col("n").alias("before"), "starts", "phrase", F.col("ending").alias("inner"))
        longer = pairs.join(before, ["lang", "first"]).join(single, ["lang", "next"])
        if length == 1:
            after = level.select("lang", F.col("number").alias("next"), F.col("number").alias("ending"), F.col("n").alias("after"), "ends")
            longer = longer.join(after, ["lang", "next"])
        else:
            after = shorter.select("lang", F.col("first").alias("inner"), "next", F.col("number").alias("ending")).join(
                level.select("lang", F.col("number").alias("ending"), F.col("n").alias("after"), "ends"), ["lang", "ending"]
            )
            longer = longer.join(after, ["lang", "inner", "next"])
        longer = stored(
            longer.select(
                "lang", "number", "first", "n", "ending", F.concat_ws(" ", "phrase", "word").alias("phrase"),
                F.concat("starts", F.array("before")).alias("starts"), F.concat("ends", F.array("after")).alias("ends"),
            ),
            "phrases",
        )
        # A longer phrase that covers half of this one has a part that is one word longer and does so too.
        covers = longer.select("lang", "n", F.explode(F.array("first", "ending")).alias("number")).groupBy("lang", "number").agg(F.max("n").alias("cover"))
        if length > 1:
            found = _uncovered(level, covers) if found is None else found.unionByName(_uncovered(level, covers))
        if length + 1 < max_words:
            known = learnt_numbers(tiles, pairs, blocks, areas)
            shorter_spans = spans
            spans = stored(spans.groupBy("block").cogroup(known.groupBy("of")).applyInPandas(_longer_phrases(length), _SPANS), "spans")
            discard(shorter_spans)
        discard(tiles)
        shorter, level = pairs, longer
    found = level.select("lang", "phrase", "n", "starts", "ends") if found is None else found.unionByName(level.select("lang", "phrase", "n", "starts", "ends"))
    return found, totals


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, block_words: int = BLOCK_WORDS) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the phrases of each language that stick together most.

    ``docs`` needs lang and text; a null language counts as ``und``, a null text as empty. Phrases
    have 2 to ``max_words`` words within a piece of text and occur ``a`` >= ``min_count`` times.
    Cut in two parts that occur l and r times, a phrase scores floor(10^6 * a * a / (l * r)); its
    weakest cut counts, of equals the first. ``n`` is the number of words of the language. A phrase
    inside a longer one that has at least half of its occurrences is left out. The best ``top`` of a
    language are ranked by score, then a, then in order of UTF-8 bytes. An empty table gives an empty one.
    """
    with small_batches(docs.sparkSession):
        found, totals = _counted_phrases(docs, max_words, min_count, block_words)
    a = F.col("n").cast("decimal(16,0)")
    squared = a * a * F.lit(1_000_000).cast("decimal(7,0)")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("starts")),
        lambda k: F.struct(
            F.call_function(
                "div", squared.cast("decimal(38,0)"),
                F.element_at("starts", k).cast("decimal(16,0)") * F.element_at("ends", F.size("ends") - k + 1).cast("decimal(16,0)"),
            ).alias("score"),
            k.alias("k"), F.element_at("starts", k).alias("l"), F.element_at("ends", F.size("ends") - k + 1).alias("r"),
        ),
    )
    scored = found.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _uncovered(level: DataFrame, covers: DataFrame) -> DataFrame:
    """Phrases without a longer one that has at least half of their occurrences."""
    covered = level.join(covers, ["lang", "number"], "left")
    return covered.where("cover is null or 2 * cover < n").select("lang", "phrase", "n", "starts", "ends")
