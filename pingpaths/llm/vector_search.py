"""Exact search for the vectors with the highest inner products, by aggregating sorted lists.

Components are turned into integers, so scores are exact. A vector's components are cut into groups,
and each group has a list of all vectors, sorted by the length of their part in it. A search reads
the lists from the top, in step. What has been read of a vector gives its partial score; what has not
is bounded by the query's part times the length at which the list stands. Reading stops once no
vector outside a small set can still reach the best scores, and only those are scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingpaths.config import checkpointed

SCALE = 256
GROUP_COMPONENTS = 8
BLOCK_VECTORS = 8192  # vectors that a task searches
BLOCK_QUERIES = 1024  # queries that it answers
STEP_QUERIES = 256
FOUND = "query_id long, vec_id long, score long"


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query, other than its own: highest score, then smallest id."""
    n, width = vectors.shape
    cuts = [slice(a, a + GROUP_COMPONENTS) for a in range(0, width, GROUP_COMPONENTS)]
    data, asked = vectors.astype(np.float64), queries.astype(np.float64)
    lengths = np.stack([np.sqrt((data[:, c] ** 2).sum(1)) for c in cuts])
    lists = np.argsort(-lengths, axis=1, kind="stable")
    weights = np.stack([np.sqrt((asked[:, c] ** 2).sum(1)) for c in cuts], axis=1)
    own = ids[None, :] == query_ids[:, None]
    known = np.zeros((len(asked), n))
    unread = np.ones((len(cuts), n))
    depth = 0
    while True:
        further = min(n, max(2 * depth, n // 8, k + 1))
        for g, cut in enumerate(cuts):
            rows = lists[g, depth:further]
            known[:, rows] += asked[:, cut] @ data[rows, cut].T
            unread[g, rows] = 0
        depth = further
        stand = lengths[np.arange(len(cuts)), lists[:, depth - 1]]
        slack = (weights * stand) @ unread
        slack += 1e-9 * (1 + np.abs(known) + slack)  # rounding
        low = np.where(own, -np.inf, known - slack)
        least = np.partition(low, n - k, axis=1)[:, n - k] if n > k else np.full(len(asked), -np.inf)
        able = (known + slack >= least[:, None]) & ~own
        if depth == n or able.sum() <= 4 * k * len(asked):
            break
    found = []
    for i in range(len(asked)):
        rows = np.flatnonzero(able[i])
        scores = vectors[rows] @ queries[i]
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(found)


def _matrix(rows: pd.DataFrame, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, parts in enumerate(rows["parts"]):
        out[i, :len(parts)] = parts
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """For every vector that `is_query` chooses, the `k` others with the highest integer inner products.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`. Ties go to the smaller id. A query with fewer
    than k others gets them all.

    Rows whose id or vector is null, or whose vector is empty or holds a null or non-finite component, take
    no part. Of rows that repeat an id one is used. A shorter vector counts as filled up with zeros.
    Scores must fit 64 bits. Every query meets every vector, in blocks of bounded size.
    """
    value = F.col(vector_col)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    table = checkpointed(
        vectors.where(F.col(id_col).isNotNull() & (F.size(value) > 0) & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("parts"))
        .dropDuplicates(["id"]))
    n, asking = table.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    held = table.select("id", "parts", block.alias("block"),
                        F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"))
    asked = table.where("asks").select("id", "parts", query_block.alias("query_block"),
                                       F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(map(len, [*rows["parts"], *queries["parts"]]))
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        data, questions = _matrix(rows, width), _matrix(queries, width)
        return pd.concat([search_block(ids, data, query_ids[i:i + STEP_QUERIES], questions[i:i + STEP_QUERIES], k)
                          for i in range(0, len(queries), STEP_QUERIES)])

    found = held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
