"""Byte-level BPE: texts to token ids and back, by a table of ranks.

A text is cut into pieces by a pattern, and each piece, as single bytes at first, is joined
again and again where two neighbours together have the lowest rank, until none have one.

Most of a corpus consists of few words. These are counted over all texts and folded once, by
Spark's higher-order functions over arrays of bytes with the ranks as a broadcast map. Their ids,
a table of fixed size, then go to all tasks, which look words up and apply the same ranks to
the rare ones on the spot. So no word has to be shuffled to its ids and back to its text.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words folded once for all texts, and the longest of them in bytes.
COMMON_WORDS = 50_000
LONGEST_WORD = 32
_BUCKETS = 8192
# Blocks in which common words meet the ranks, each with a copy of them.
_WORD_BLOCKS = 32
_WORDS_KEPT = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with one column, ``ranks``: an array of small maps from hexadecimal bytes to their rank.

    Small, since Spark searches a map from its beginning. As a literal the ranks would stand in every
    version of a plan and its text, which takes the driver hundreds of MB.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex()
        buckets[zlib.crc32(key.encode()) % _BUCKETS][key] = rank
    return spark.createDataFrame([(buckets,)], "ranks array<map<string,int>>")


def rank_of(key: Column) -> Column:
    """The rank of a column of hexadecimal bytes by the column ``ranks``, null if they have none."""
    return F.element_at(F.get("ranks", F.crc32(key.cast("binary")) % _BUCKETS), key)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fold_merges(word: Column, rank) -> Column:
    """Token ids of a column of binary words, none of them empty."""
    size = F.octet_length(word)
    single = F.transform(F.sequence(F.lit(1), size), lambda i: F.lower(F.hex(F.substring(word, i, F.lit(1)))))

    def join_lowest(pieces: Column, _: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(pieces) - 1)
        pairs = F.transform(places, lambda i: rank(F.concat(F.element_at(pieces, i), F.element_at(pieces, i + 1))))

        def joined(found: Column) -> Column:
            at = F.array_position(found, F.array_min(found)).cast("int")
            pair = F.concat(F.element_at(pieces, at), F.element_at(pieces, at + 1))
            return F.concat(F.slice(pieces, F.lit(1), at - 1), F.array(pair), F.slice(pieces, at + 2, F.size(pieces)))

        merge = _let(pairs, lambda found: F.when(F.array_min(found).isNull(), pieces).otherwise(joined(found)))
        return F.when(F.size(pieces) < 2, pieces).otherwise(merge)

    return F.transform(F.aggregate(F.sequence(F.lit(1), size), single, join_lowest), rank)


def common_words(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """The most frequent words of all texts, with the space before them, as binary values."""
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    counts = found.groupBy("word").count().where(F.octet_length("word") <= LONGEST_WORD)
    return counts.orderBy(F.desc("count"), "word").limit(words).select(F.col("word").cast("binary").alias("word"))


def _edge_space(part: str) -> bool:
    return not part or part[0].isspace() or part[-1].isspace()


@dataclass
class ByteBPE:
    """Encodes and decodes texts by ``ranks``, starting from the ids of common words."""

    ranks: dict[bytes, int]
    words: dict[str, bytes]
    pattern: str = PATTERN
    _ready: dict[str, object] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": {}}

    def _prepare(self) -> None:
        encoding = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._ready |= {"encoding": encoding, "tokens": tokens, "known": dict(self.words)}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers; none for a null or empty text.

        A space between two visible characters always begins a new piece. A text without any other
        spaces is therefore encoded from space to space, and each part remembered.
        """
        if not text:
            return b""
        if not self._ready:
            self._prepare()
        parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        known = self._ready["known"]
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            new = {p for p in parts if p not in known}
        if not parts[0] or any(_edge_space(p.removeprefix(" ")) for p in new):
            return self._merged(text)
        if len(known) > len(self.words) + _WORDS_KEPT:
            known.clear()
            known.update(self.words)
            new = {p for p in parts if p not in known}
        known.update((p, self._merged(p)) for p in new)
        return b"".join([known[p] for p in parts])

    def _merged(self, text: str) -> bytes:
        return np.array(self._ready["encoding"].encode_ordinary(text), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for, one token after another."""
        if not self._ready:
            self._prepare()
        tokens = self._ready["tokens"]
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def prepare_encoder(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", words: int = COMMON_WORDS) -> ByteBPE:
    """An encoder that knows the ids of the ``words`` most frequent words of ``docs``."""
    block = F.pmod(F.xxhash64("word"), F.lit(_WORD_BLOCKS))
    blocks = common_words(docs, text_col, words).groupBy(block.alias("block")).agg(F.collect_list("word").alias("words"))
    folded = F.transform("words", lambda w: F.struct(w.alias("word"), fold_merges(w, rank_of).alias("ids")))
    rows = blocks.crossJoin(F.broadcast(rank_table(docs.sparkSession, ranks))).select(F.inline(folded)).toPandas()
    known = {bytes(w).decode(): np.asarray(i, "<u4").tobytes() for w, i in zip(rows["word"], rows["ids"])}
    return ByteBPE(ranks, known)


def encoded(text: str, encoder: Broadcast) -> Column:
    """Binary column of the ids of each text, little-endian and 32 bits each; null and empty texts have none.

    ``encoder`` is a broadcast ``ByteBPE``, so that tasks in one process share the words it has met.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([encoder.value.encode(t) for t in texts], dtype=object)

    return encode(F.col(text))


def decoded(ids: str, encoder: Broadcast) -> Column:
    """Binary column of the bytes that each document's ids stand for."""

    @F.pandas_udf("binary")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([encoder.value.decode(v) for v in values], dtype=object)

    return decode(F.col(ids))
