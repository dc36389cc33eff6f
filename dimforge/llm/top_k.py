"""Exact top-k search over integer vectors by inner product, with MaxScore pruning.

A vector's dimensions are the terms of a document. For each query, the span of values that a
dimension takes in a shard bounds what it can add to a score. Dimensions with the smallest
bounds, which together can't lift a vector into the top k, are non-essential: the search goes
through the postings of the essential ones only, and looks up the others for vectors that can
still compete, dropping these as soon as they can't. Nothing is approximated; the best of every
shard are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard, queries in a block, and vectors scored first to get a threshold.
SHARD_ROWS = 16384
BLOCK_QUERIES = 2048
_SEEDS = 512


def scaled_vector(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) for each component x; null for null vectors and those with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    return matrix


def max_score(
    query: np.ndarray, postings: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], threshold: float, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors that reach ``threshold``.

    ``postings`` has a row per dimension and a column per vector; ``bounds`` holds the least and
    greatest value in each row. ``own`` marks columns that don't compete.
    """
    most = np.maximum(query * bounds[0], query * bounds[1])
    span = np.abs(query) * (bounds[1] - bounds[0])
    order = np.argsort(-span, kind="stable")
    # Measured from the least possible score, every term adds something from 0 to its span.
    reach = threshold - (most.sum() - span.sum())
    rest = np.cumsum(span[order][::-1])[::-1]
    essential = int(np.searchsorted(-rest, -reach, side="right"))
    totals = query[order[:essential]] @ postings[order[:essential]]
    ahead = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
    alive = np.flatnonzero((totals + ahead[essential] >= threshold) & ~own)
    totals = totals[alive]
    for at in range(essential, len(order), 4):
        terms = order[at : at + 4]
        totals = totals + query[terms] @ postings[np.ix_(terms, alive)]
        kept = totals + ahead[min(at + 4, len(order))] >= threshold
        alive, totals = alive[kept], totals[kept]
    return alive, totals


def search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one shard for every query, ties to the smaller id."""
    width = max(vectors["vector"].map(len).max(), queries["vector"].map(len).max())
    vectors = vectors.sort_values("id", ignore_index=True)
    ids, table = vectors["id"].to_numpy(), _matrix(vectors["vector"], width)
    postings = np.ascontiguousarray(table.T)
    bounds = postings.min(1), postings.max(1)
    wanted = _matrix(queries["vector"], width)
    seeds = wanted @ postings[:, :_SEEDS]
    found = []
    for query_id, query, seed in zip(queries["id"], wanted, seeds):
        own = ids == query_id
        others = seed[~own[:_SEEDS]]
        threshold = np.partition(others, -k)[-k] if len(others) >= k else -np.inf
        places, scores = max_score(query, postings, bounds, threshold, own)
        best = np.lexsort((ids[places], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[places[best]], scores[best].astype(np.int64)))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank from 1, vec_id and score: the k vectors with the greatest inner product for every query.

    Both tables have the columns id, of whole numbers, and vector, of arrays of whole numbers; a
    missing last component counts as 0. Rows without a vector take no part, a query never finds
    its own id, and ties go to the smaller id. With fewer than k candidates all are returned.

    Every query meets every vector, in blocks of bounded size.
    """
    usable, asked = (df.where("id is not null and vector is not null").select("id", "vector") for df in (vectors, queries))
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks))
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (shards, blocks))
    dealt = usable.select(shard.alias("shard"), every_block.alias("block"), "id", "vector")
    sent = asked.select(every_shard.alias("shard"), block.alias("block"), "id", "vector")

    def search(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if part.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_shard(part, block, k)

    found = dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
