"""How far the sources of a language differ in the words they use, and which words set each source apart.

Word counts of all sources come from single-pass indexing: every task counts the words of its
documents in memory and, whenever its block is full, hands on a run of postings sorted by word.
Runs are split by a hash of the word, and a heap merges the runs of each such shard into
frequencies. No more than ``MERGED_AT_ONCE`` runs meet in one merge; more are merged in rounds, so
a word that every document has is summed up on the way and never fills a task.

A word's share in a group of texts is 1 + floor(10^9 * (count + 1) / (words + different words)),
and the difference of a share p from a share q is floor((p - q)^2 / q), both exactly. To sum up
the differences of two sources over all words, words that neither has are worth a constant, and
words that only one has depend on its count alone. What remains are corrections for words that
both have, taken shard by shard.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import discard, stored

# Words that a task indexes before it hands on a run.
BLOCK_WORDS = 4_000_000
# Runs merged in one go, and postings in a shard.
MERGED_AT_ONCE = 64
SHARD_POSTINGS = 100_000
# ASCII letters in lower case and all bytes of other characters; anything else parts words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# ``place`` numbers the words of a run or shard in their order.
_POSTINGS = "run bigint, place bigint, lang string, term binary, source string, n bigint, docs bigint"


class WordBlock:
    """The words of some texts of one language, as numbers, with the source of each text."""

    def __init__(self) -> None:
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.sources: dict[str, int] = defaultdict(count().__next__)
        self.texts: list[np.ndarray] = []
        self.text_sources: list[int] = []

    def add(self, source: str, words: list[bytes]) -> None:
        self.texts.append(np.fromiter(map(self.terms.__getitem__, words), np.int32, len(words)))
        self.text_sources.append(self.sources[source])

    def postings(self) -> pd.DataFrame:
        """place, term, source, n and docs, sorted by term."""
        terms = sorted(self.terms)
        rank = np.empty(len(terms), np.int64)
        rank[[self.terms[t] for t in terms]] = np.arange(len(terms))

        def counted(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            source = np.repeat(self.text_sources, [len(t) for t in texts])
            return np.unique(rank[np.concatenate(texts)] * len(self.sources) + source, return_counts=True)

        pairs, n = counted(self.texts)
        _, docs = counted([np.unique(t) for t in self.texts])
        place, source = np.divmod(pairs, len(self.sources))
        names = np.array(terms, object), np.array(list(self.sources), object)
        return pd.DataFrame({"place": place, "term": names[0][place], "source": names[1][source], "n": n, "docs": docs})


def word_runs(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Sorted runs of (lang, term, source, occurrences, documents) over all texts; null values count as ''."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[str, WordBlock] = defaultdict(WordBlock)
        held = part = number = 0

        def run() -> Iterator[pd.DataFrame]:
            first = 0
            for lang in sorted(blocks):
                postings = blocks[lang].postings().assign(lang=lang, run=(part << 24) + number)
                postings["place"] += first
                first += len(blocks[lang].terms)
                yield postings[["run", "place", "lang", "term", "source", "n", "docs"]]

        for batch in batches:
            for part, lang, source, text in zip(batch["part"], batch["lang"], batch["source"], batch["text"]):
                words = text.encode().translate(_LETTERS).split()
                if words:
                    blocks[lang].add(source, words)
                    held += len(words)
                if held >= block_words:
                    yield from run()
                    blocks.clear()
                    held, number = 0, number + 1
        yield from run()

    texts = docs.select(F.spark_partition_id().alias("part"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInPandas(index, _POSTINGS)


def _merged(runs: pd.DataFrame) -> pd.DataFrame:
    """place, lang, term, source, n and docs of a shard: its runs merged by a heap, word by word."""
    order = np.lexsort((runs["place"], runs["run"]))
    run, place = runs["run"].to_numpy()[order], runs["place"].to_numpy()[order]
    starts = np.flatnonzero((np.diff(run, prepend=run[0]) != 0) | (np.diff(place, prepend=-1) != 0))
    langs, terms = (runs[c].to_numpy()[order[starts]] for c in ("lang", "term"))
    cuts = [*np.flatnonzero(np.diff(run[starts], prepend=run[0] - 1)).tolist(), len(starts)]
    readers = [zip(langs[i:j], terms[i:j], range(i, j)) for i, j in zip(cuts, cuts[1:])]
    number, last, numbers, firsts = -1, None, np.empty(len(starts), np.int64), []
    for lang, term, word in heapq.merge(*readers):
        if (lang, term) != last:
            last, number = (lang, term), number + 1
            firsts.append(word)
        numbers[word] = number
    source, sources = pd.factorize(runs["source"].to_numpy()[order])
    pairs = np.repeat(numbers, np.diff(np.append(starts, len(run)))) * len(sources) + source
    found, inverse = np.unique(pairs, return_inverse=True)
    sums = np.zeros((2, len(found)), np.int64)
    for total, column in zip(sums, ("n", "docs")):
        np.add.at(total, inverse, runs[column].to_numpy()[order])
    place, source = np.divmod(found, len(sources))
    word = np.array(firsts)[place]
    return pd.DataFrame({"place": place, "lang": langs[word], "term": terms[word], "source": sources[source], "n": sums[0], "docs": sums[1]})


def word_frequencies(docs: DataFrame, min_docs: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """shard and place (which tell words apart), lang, term, source, n, total (in the language) and is_first (once for each word).

    Words that fewer than ``min_docs`` documents of a language hold are left out.
    """

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        return _merged(runs).assign(run=runs["part"].iat[0], shard=runs["shard"].iat[0])

    def finish(runs: pd.DataFrame) -> pd.DataFrame:
        found = _merged(runs)
        sums = np.zeros((2, found["place"].iat[-1] + 1), np.int64)
        for total, column in zip(sums, ("n", "docs")):
            np.add.at(total, found["place"], found[column])
        found = found.assign(total=sums[0][found["place"]], is_first=found["place"].diff().ne(0), shard=runs["shard"].iat[0])
        return found.loc[sums[1][found["place"]] >= min_docs, ["shard", "place", "lang", "term", "source", "n", "total", "is_first"]]

    runs = stored(word_runs(docs, block_words), "word-runs")
    size = runs.agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("run").alias("runs")).first()
    shards = max(4 * docs.sparkSession.sparkContext.defaultParallelism, size["postings"] // SHARD_POSTINGS + 1)
    split = runs.withColumn("shard", F.pmod(F.xxhash64("lang", "term"), F.lit(shards)))
    left = size["runs"]
    while left > MERGED_AT_ONCE:
        left = -(-left // MERGED_AT_ONCE)
        parted = split.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(left)))
        split = parted.groupBy("shard", "part").applyInPandas(merge, _POSTINGS + ", shard bigint")
    columns = "shard bigint, place bigint, lang string, term binary, source string, n bigint, total bigint, is_first boolean"
    found = stored(split.groupBy("shard").applyInPandas(finish, columns), "word-frequencies")
    discard(runs)
    return found


def share(count: str, size: str) -> Column:
    """1 + floor(10^9 * (count + 1) / size), exactly, for sizes below 2^53: long division by three digits at a time."""
    return F.expr(
        f"1 + ({count} + 1) * 1000 div {size} * 1000000"
        f" + ({count} + 1) * 1000 % {size} * 1000 div {size} * 1000"
        f" + ({count} + 1) * 1000 % {size} * 1000 % {size} * 1000 div {size}"
    )


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q), exactly."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_corrections(postings: pd.DataFrame) -> pd.DataFrame:
    """What words that two sources share add to the sum of their differences, beside what each adds alone."""
    postings = postings.sort_values("place")
    word = postings["place"].to_numpy()
    place, groups = postings.set_index(["lang", "source"]).index.factorize()
    p, p0 = postings["p"].to_numpy(), postings["p0"].to_numpy()

    def far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // b

    sums, first, lag = [], np.arange(len(word)), 1
    while True:
        first = first[first + lag < len(word)]
        first = first[word[first] == word[first + lag]]
        if not len(first):
            break
        for i, j in ((first, first + lag), (first + lag, first)):
            value = far(p[i], p[j]) - far(p[i], p0[j]) - far(p0[i], p[j]) + far(p0[i], p0[j])
            sums.append(pd.DataFrame({"g": place[i], "h": place[j], "value": value}).groupby(["g", "h"], as_index=False).sum())
        lag += 1
    if not sums:
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []}).astype({"value": "int64"})
    total = pd.concat(sums).groupby(["g", "h"], as_index=False)["value"].sum()
    left, right = groups.take(total["g"]), groups.take(total["h"])
    return pd.DataFrame(
        {"lang": left.get_level_values(0), "source": left.get_level_values(1), "item": right.get_level_values(1), "value": total["value"]}
    )


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_words: int = BLOCK_WORDS) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source is from every other, and the words that set it apart.

    ``docs`` needs lang, source and text; null values count as ''. Part ``pair`` ranks all other
    sources of the language by the summed differences of the source's shares from theirs. Part
    ``term`` ranks up to ``top_terms`` words that are more frequent in the source than in its
    language. Words count if at least ``min_docs`` documents of the language hold them. A source
    without words has shares too; where a language has no such words at all, its pairs have value 0.
    An empty table gives an empty one.
    """
    words = word_frequencies(docs, min_docs, block_words)
    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    held = words.groupBy("lang", "source").agg(F.sum("n").alias("held"))
    languages = words.where("is_first").groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("total").alias("lang_held"))
    sizes = (
        sources.join(held, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0, ["held", "words", "lang_held"])
        .withColumn("size", F.col("held") + F.col("words")).withColumn("lang_size", F.col("lang_held") + F.col("words"))
        .withColumn("p0", F.when(F.col("words") > 0, share("0L", "size")))
    )
    # One row for each source of a language.
    sizes = stored(sizes.select("lang", "source", "words", "size", "lang_size", "p0"), "source-sizes")
    shares = stored(
        words.join(sizes, ["lang", "source"])
        .select("shard", "place", "lang", "term", "source", "p0", share("n", "size").alias("p"), share("total", "lang_size").alias("q")), "word-shares"
    )
    discard(words)

    apart = shares.where("p > q")
    terms = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))

    others = sizes.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    both = sizes.join(others, "lang").where("source != item")
    nothing = both.select("lang", "source", "item", F.coalesce(F.col("words") * difference(F.col("p0"), F.col("q0")), F.lit(0)).alias("value"))
    # Sources have few different counts, so words of equal count are taken together.
    counts = shares.groupBy("lang", "source", "p0", "p").agg(F.count(F.lit(1)).alias("m"))
    alone = counts.join(others, "lang").where("source != item")
    own = F.col("m") * (difference(F.col("p"), F.col("q0")) - difference(F.col("p0"), F.col("q0")))
    theirs = F.col("m") * (difference(F.col("q0"), F.col("p")) - difference(F.col("q0"), F.col("p0")))
    corrections = shares.select("shard", "place", "lang", "source", "p", "p0").groupBy("shard").applyInPandas(
        _pair_corrections, "lang string, source string, item string, value bigint"
    )
    both_ways = F.array(F.struct("source", "item", own.alias("value")), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), theirs.alias("value")))
    pairs = (
        nothing.unionByName(alone.select("lang", F.explode(both_ways).alias("_pair")).select("lang", "_pair.*")).unionByName(corrections)
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
