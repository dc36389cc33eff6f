"""Corpus jobs, each (spark, folder) -> DataFrame over the tables in a folder.

Paths of vocabulary files default to the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import (
    byte_bpe,
    collocations,
    decontamination,
    divergence,
    language_id,
    line_dedup,
    packing,
    sharding,
    simhash,
    token_files,
    top_k,
    toxicity,
)
from dimforge.llm.samples import sample_by
from dimforge.session import read_table, work_path

SHARDS = 16
END_OF_TEXT = 1
SEQUENCE_TOKENS = 4096


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(of: int) -> Column:
    """Which of ``of`` equal parts a document is in, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them, held out, teach nothing."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    training = docs.where(_remainder(5) != 0)
    labels = read_table(spark, folder, "labels").where("toxic is not null").where(_remainder(5) != 0)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # The ids are chosen first: they are few, and so no text has to be shuffled to its label.
    chosen = sample_by(labels.where("toxic = 1").select("doc_id", "toxic"), "toxic", toxicity.SAMPLE_DOCUMENTS)
    toxic = training.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    model = toxicity.train_toxicity_model(toxic, training, prior)
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), top_k.scaled_vector("embedding").alias("vector")
    )
    return top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5)


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back where every document lies, with a checksum of its ids."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), END_OF_TEXT
    )
    found = token_files.read_token_files(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "bigint")
    return found.withColumnRenamed("ids", "ids_crc32")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place has already."""
    return line_dedup.remove_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal size, at most one row apart."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.assign_shards(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the token ids of each text, and the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoder = docs.sparkSession.sparkContext.broadcast(byte_bpe.prepare_encoder(docs, ranks))
    return docs.withColumn("ids", byte_bpe.encoded("text", encoder)).withColumn("decoded", byte_bpe.decoded("ids", encoder))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, held out, teach nothing."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def sticky_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, in pieces if it is long, in training sequences of 4,096 tokens, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
