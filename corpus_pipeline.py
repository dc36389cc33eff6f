"""From raw documents to token ids: language, repeated lines, near copies, benchmark passages, tokens.

Every stage takes (spark, docs, folder) and works on all documents that the one before it kept.
All but the last return the columns of the documents table. Each row is judged by its own text,
so missing or repeated document ids do no harm; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontamination, jobs, language_id, line_dedup, simhash
from dimforge.session import discard, finished, read_table, stored


# Characters that the driver keeps of the text of a plan; some plans hold large lookup tables.
PLAN_TEXT = 20_000
# Bytes of documents handed to Python at once. A worker keeps the memory that its largest batch took, also in later stages.
BATCH_BYTES = 4 << 20


def tidy(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage``, after Spark was let free what the stages before it left behind."""

    @wraps(stage)
    def tidied(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.maxPlanStringLength", PLAN_TEXT)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        # Shuffle files and broadcasts are deleted once the driver has collected their handles.
        spark._jvm.System.gc()
        return stage(spark, docs, folder)

    return tidied


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number for each row, since document ids may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


@tidy
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language was recognised."""
    found = language_id.identify_languages(docs, read_table(spark, folder, "documents"))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


@tidy
def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier place has already."""
    kept = line_dedup.remove_repeated_runs(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@tidy
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; a missing id counts as smallest.

    Texts without a word are copies of each other.
    """
    rows = numbered(docs)
    keyed = rows.select(F.struct("doc_id", "_row").alias("key"), "text")
    groups = simhash.near_duplicate_groups(keyed, shingle_words=4, max_distance=4, id_col="key")
    first = groups.where("key = component_id").select("key._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


@tidy
def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.benchmark_passages(rows, read_table(spark, folder, "benchmark"), id_col="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


@tidy
def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids (little-endian, 32 bits each), n_tokens, and whether the ids decode to the text again."""
    return jobs.encode_documents(docs.select("doc_id", "text")).select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("near copies", one_of_each),
    ("benchmark passages", clean_of_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder, each stored before the next one reads it.

    Only one stage's result is kept at a time.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        kept = finished(lambda: stage(spark, docs, folder), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
