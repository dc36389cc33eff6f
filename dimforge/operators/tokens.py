"""Word statistics over a text column: token frequency and token co-occurrence.

Both pre-aggregate identical texts first, so a name repeated on millions of
rows is tokenised once and weighted by its count. Pairs are formed only
within one text's own token set, whose size the text bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words dropped from column-name style tokens.
DEFAULT_STOP_WORDS = ["id", "name", "date"]


def _tokens(text: str, separator: str, stop_words: list[str]):
    pieces = F.split(F.lower(F.col(text)), separator, -1)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(pieces, lambda t: (t != F.lit("")) & ~F.array_contains(stops, t))


def token_frequency(
    df: DataFrame, text: str, separator: str = " ", stop_words: list[str] | None = None
) -> DataFrame:
    """Every occurrence of every token: (token, freq)."""
    stops = DEFAULT_STOP_WORDS if stop_words is None else stop_words
    texts = df.where(F.col(text).isNotNull()).groupBy(F.lower(F.col(text)).alias(text)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    exploded = texts.select(F.explode(_tokens(text, separator, stops)).alias("token"), "_n")
    return exploded.groupBy("token").agg(F.sum("_n").cast("bigint").alias("freq"))


def token_pairs(df: DataFrame, text: str, separator: str = " ", stop_words: list[str] | None = None) -> DataFrame:
    """For each pair of different tokens a < b, the number of texts containing both: (token_a, token_b, weight)."""
    stops = DEFAULT_STOP_WORDS if stop_words is None else stop_words
    texts = df.where(F.col(text).isNotNull()).groupBy(F.lower(F.col(text)).alias(text)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    sets = texts.select(F.array_sort(F.array_distinct(_tokens(text, separator, stops))).alias("_t"), "_n")
    sets = sets.where(F.size("_t") >= 2).groupBy("_t").agg(F.sum("_n").alias("_n"))
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("_t") - 1),
            lambda i: F.transform(
                F.slice(F.col("_t"), i + 1, F.size("_t")),
                lambda b: F.struct(F.element_at(F.col("_t"), i).alias("a"), b.alias("b")),
            ),
        )
    )
    exploded = sets.select(F.explode(pairs).alias("_p"), "_n")
    return exploded.groupBy(F.col("_p.a").alias("token_a"), F.col("_p.b").alias("token_b")).agg(
        F.sum("_n").cast("bigint").alias("weight")
    )
