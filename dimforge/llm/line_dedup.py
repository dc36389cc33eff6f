"""Repeated runs of lines, found with a suffix array over line ids.

Every document is a sequence of line ids, and every line starts a suffix. The suffixes are
sorted by prefix doubling: their ranks by the first line, then by two lines, then by four, each
from two ranks of the step before. Suffixes with equal ranks share a prefix; they form an
interval of the suffix array. Runs that hold a given number of words are looked up there, of
each interval the earliest run stays, and what the later ones cover is a copy.

A run that occurs again is made of shorter runs that occur again, so the doubling may stop at
runs that are just long enough: together they cover the longest repeated runs exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.numbering import dense_ids
from dimforge.session import discard, stored

MIN_WORDS = 5
_DOC = ["doc", "version"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _reach(words: Column, at: Column, step: int, min_words: int) -> Column:
    """How many lines from ``at`` on, forwards or backwards, hold ``min_words`` words; null if all of them hold fewer."""
    span = F.slice(words, at + 1, F.lit(min_words)) if step > 0 else F.reverse(
        F.slice(words, F.greatest(at + 2 - min_words, F.lit(1)), F.least(at + 1, F.lit(min_words)))
    )
    counted = F.aggregate(
        span,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
        lambda got, n: F.when(got["words"] >= min_words, got).otherwise(
            F.struct((got["words"] + n).alias("words"), (got["lines"] + 1).alias("lines"))
        ),
    )
    return F.when(counted["words"] >= min_words, counted["lines"])


def line_table(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """A row for each line with a word: its document, place, id, and the lines it takes to reach ``min_words``."""
    kept = F.filter(
        F.transform(_lines(F.col(text_col)), lambda line, i: F.struct(i.alias("line_no"), F.trim(line).alias("line"))),
        lambda x: x["line"].rlike(r"\S"),
    )
    counted = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), kept.alias("lines")).withColumn(
        "words", F.transform("lines", lambda x: F.regexp_count(x["line"], F.lit(r"\S+")))
    )
    described = F.transform(
        "lines",
        lambda x, i: F.struct(
            x["line_no"].alias("line_no"),
            F.unhex(F.md5(x["line"])).alias("line_id"),
            _reach(F.col("words"), i, 1, min_words).alias("ahead"),
            _reach(F.col("words"), i, -1, min_words).alias("behind"),
        ),
    )
    return counted.select(*_DOC, F.posexplode(described).alias("place", "line")).select(*_DOC, "place", "line.*")


def _ranked(suffixes: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Rank suffixes by ``keys``; those that share them with no other suffix get none."""
    shared = suffixes.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).count().where("count > 1").select(*keys)
    return suffixes.join(dense_ids(shared, keys, rank), keys, "left")


def _later(column: str, lines: int) -> Column:
    """The value ``lines`` lines further down in the same document; null where a line between has dropped out."""
    following = Window.partitionBy(*_DOC).orderBy("place")
    return F.when(F.lead("place", lines).over(following) == F.col("place") + lines, F.lead(column, lines).over(following)) if lines else F.col(column)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of lines that repeat an earlier run: doc, version (a hash of the text), first_line and last_line, from 0.

    A run is one or more lines in a row with ``min_words`` words or more between them. Lines are
    compared without the spaces around them. Empty lines are passed over: those inside a run belong to
    it, those between two runs do not. Of equal runs the one
    with the smallest document id, or the first in its document, is no copy. Rows equal in id and
    text count as one document. Null and empty texts have no lines.
    """
    table = stored(line_table(docs, id_col, text_col, min_words), "lines")
    suffixes = _ranked(table, ["line_id"], "rank_0").where("rank_0 is not null").drop("line_id")
    suffixes = stored(suffixes.dropDuplicates([*_DOC, "place"]), "suffixes")
    discard(table)
    steps = min_words.bit_length() - 1
    for k in range(steps):
        paired = suffixes.withColumn("next", _later(f"rank_{k}", 1 << k))
        doubled = stored(_ranked(paired, [f"rank_{k}", "next"], f"rank_{k + 1}").drop("next"), "suffixes")
        discard(suffixes)
        suffixes = doubled

    def run(lines: int) -> Column:
        """The run of so many lines from here, known by the ranks of its first and last halves, if it is one to look for."""
        k = lines.bit_length() - 1
        tail = _later(f"rank_{k}", lines - (1 << k))
        wanted = (F.col("ahead") == lines) | (_later("behind", lines - 1) == lines)
        return F.when(
            wanted & F.col(f"rank_{k}").isNotNull() & tail.isNotNull(),
            F.struct(F.lit(lines).alias("lines"), F.col(f"rank_{k}").alias("head"), tail.alias("tail"), _later("line_no", lines - 1).alias("last_line")),
        )

    runs = stored(
        suffixes.select(*_DOC, "place", F.col("line_no").alias("first_line"), F.array_compact(F.array(*map(run, range(1, min_words + 1)))).alias("runs"))
        .select(*_DOC, "place", "first_line", F.inline("runs")),
        "runs",
    )
    discard(suffixes)
    key, spot = ["lines", "head", "tail"], F.struct(*_DOC, "place")
    earliest = runs.groupBy(*key).agg(F.min(spot).alias("earliest"), F.count("*").alias("runs")).where("runs > 1")
    # Stored, so that both sides of the join are dealt out anew and Spark can split a very common run.
    earliest = stored(earliest, "earliest-runs")
    copies = runs.join(earliest, key).where(spot != F.col("earliest")).select(*_DOC, "first_line", "last_line")
    order = Window.partitionBy(*_DOC).orderBy("first_line", "last_line")
    before = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = copies.withColumn("new", F.when(F.col("first_line") <= before + 1, 0).otherwise(1)).withColumn(
        "stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return stretches.groupBy(*_DOC, "stretch").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")
    ).drop("stretch")


def remove_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier run, and removed_lines, their number.

    No document goes; one whose lines are all copies keeps an empty text. A line removed from one
    document always stays in an earlier place. A column of ``docs`` named removed_lines is replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy(*_DOC).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("_runs")
    ).select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "_runs")
    same = F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text_col) == F.col("_version"))
    kept = F.filter(
        _lines(F.col(text_col)),
        lambda line, i: ~F.exists("_runs", lambda r: (i >= r["first_line"]) & (i <= r["last_line"])),
    )
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    return (
        docs.drop("removed_lines")
        .join(runs, same, "left")
        .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.coalesce(removed, F.lit(0)))
        .drop("_doc", "_version", "_runs")
    )
