"""Token ids of a corpus as binary files that a training job reads without parsing.

The corpus is one long array of ids in ascending order of document id, cut into segments. A
segment is one binary value: a short head, the document boundaries as an Elias-Fano sequence,
and the ids of all its documents one after another, two or four bytes each. Segments are rows
of a Parquet table, so that any store Spark writes to can hold them; beside each stand the ids
of its documents and its place in the order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from dimforge.llm.elias_fano import EliasFano

_HEAD = struct.Struct("<4sBQ")
_MAGIC = b"TKEF"
# Ids after which a segment is closed.
SEGMENT_IDS = 1 << 21
_WORDS_KEPT = 600_000
_LETTERS = regex.compile(r"\p{L}*")
# In lower case a letter and a mark, which are cut apart: the letter belongs to those before it.
_DOTTED = "İ"
_SEGMENTS = "part int, segment int, doc_ids array<bigint>, n_ids bigint, data binary"


class WordTokenizer:
    """Encodes texts with a vocabulary that drops white space and marks ends of words, looking up words met before.

    Such a vocabulary never joins characters across white space, so a text's ids are those of
    its words in order. Nor does it join a letter with another kind of character after it, so the
    letters that a word begins with are learnt apart from what follows, mostly punctuation. Words
    are told apart without regard to A-Z, which the vocabulary lower-cases. Strings of special
    tokens in a text count as ordinary text.
    """

    _loaded: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str) -> None:
        self.plain, self.letters = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True
        self.width = 2 if self.plain.get_vocab_size() <= 1 << 16 else 4
        # Letters alone need no search for places to cut.
        self.letters.normalizer = normalizers.Lowercase()
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = getattr(self.plain.model, "end_of_word_suffix", None)
        vocabulary = self.plain.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        if not suffix or self._encode("a B,") != self._encode("a") + self._encode("b") + self._encode(","):
            raise ValueError("this vocabulary keeps white space or capitals, or has no ends of words; its texts can't be encoded by words")

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """One tokenizer for all tasks that run in this process."""
        key = hash(definition)
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def _encode(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        ids = np.array(self.letters.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, f"<u{self.width}")
        cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.width).tolist()
        data = ids.tobytes()
        self.words.update(zip(words, [data[i:j] for i, j in zip([0, *cuts], cuts)]))

    def _learn(self, words: list[bytes]) -> None:
        if len(self.words) > _WORDS_KEPT:
            self.words.clear()
        known = self.words
        # Most words are ASCII letters alone.
        letters, parts = [w for w in words if w.isalpha()], []
        for word in (w for w in words if not w.isalpha()):
            text = word.decode()
            start = _LETTERS.match(text).end() if is_normalized("NFC", text) and _DOTTED not in text else 0
            parts.append((word, text[:start].encode(), text[start:]))
        new = [s for s in dict.fromkeys([*letters, *(start for _, start, _ in parts)]) if s and s not in known]
        if new:
            self._learn_letters(new)
        for word, start, rest in parts:
            if rest:
                key = rest.encode()
                if key not in known:
                    known[key] = self._encode(rest)
                known[word] = known[start] + known[key] if start else known[key]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian integers of ``width`` bytes."""
        words = (text or "").encode().lower().split()
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            self._learn([w for w in dict.fromkeys(words) if w not in known])
            return b"".join([self.words[w] if w in self.words else self._encode(w.decode()) for w in words])


def pack_segment(documents: list[bytes], width: int) -> bytes:
    """One segment from the encoded ids of its documents."""
    ends = np.cumsum([len(d) // width for d in documents])
    head = _HEAD.pack(_MAGIC, width, int(ends[-1]) if len(ends) else 0)
    return head + EliasFano.encode(ends).to_bytes() + b"".join(documents)


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a segment, and where each of its documents ends among them."""
    magic, width, count = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    ends, at = EliasFano.from_bytes(data, _HEAD.size)
    return np.frombuffer(data, f"<u{width}", count, at), ends.select(np.arange(ends.count))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to it, and write all ids to a new folder in ascending order of ``id_col``.

    Null and empty texts hold the end id alone; null document ids come first. Repeated rows are
    written as often as they occur.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(definition)
        end = int(end_id).to_bytes(tokenizer.width, "little")
        ids, documents, size, number, part = [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            row = (part, number, ids, size // tokenizer.width, pack_segment(documents, tokenizer.width))
            return pd.DataFrame([row], columns=["part", "segment", "doc_ids", "n_ids", "data"])

        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["id"], batch["text"]):
                documents.append(tokenizer.encode(text) + end)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(documents[-1])
                if size >= SEGMENT_IDS * tokenizer.width:
                    yield segment()
                    ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield segment()

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(F.col("id").asc_nulls_first())
        .sortWithinPartitions(F.col("id").asc_nulls_first())
        .select(F.spark_partition_id().alias("part"), "id", "text")
    )
    ordered.mapInPandas(segments, _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, digest=None, digest_type: str = "array<int>") -> DataFrame:
    """doc_id, start, n_tokens and ids of every document in the files.

    ``start`` counts the ids of all documents before it. ``digest`` may turn a document's ids, a
    numpy array, into a smaller value of ``digest_type``, which then stands in the column ids.
    """
    read = digest or (lambda ids: ids.astype(np.int32))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, number, doc_ids, data in zip(*(batch[c] for c in ("part", "segment", "doc_ids", "data"))):
                ids, ends = unpack_segment(data)
                starts = np.append(0, ends[:-1])
                yield pd.DataFrame(
                    {
                        "part": part,
                        "segment": number,
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in doc_ids], "Int64"),
                        "place": starts,
                        "n_tokens": ends - starts,
                        "ids": [read(ids[i:j]) for i, j in zip(starts.tolist(), ends.tolist())],
                    }
                )

    table = spark.read.schema(_SEGMENTS).parquet(path)
    # One row for each part the files were written in, so the running total is a small table.
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = table.select("part", "segment", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside")).join(
        parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier")), "part"
    )
    columns = f"part int, segment int, doc_id bigint, place bigint, n_tokens bigint, ids {digest_type}"
    found = table.select("part", "segment", "doc_ids", "data").mapInPandas(documents, columns)
    start = (F.col("earlier") + F.col("inside") + F.col("place")).alias("start")
    return found.join(offsets, ["part", "segment"]).select("doc_id", start, "n_tokens", "ids")
