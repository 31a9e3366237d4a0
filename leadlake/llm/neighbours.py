"""Approximate nearest neighbours with a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by the order of its
nearest pivots, and posted with its position in that order in the inverted file of each of
them. A query walks the files of its own nearest pivots and ranks the vectors met there by
the footrule distance between the two orders; the best of that ranking are compared
exactly with the original vectors.

Orders tell directions apart, but a long vector has large inner products with more queries than a
short one. The closeness of two orders is therefore multiplied by the length of the vector met.

With orders cut at ``prefix`` pivots, a pivot missing from an order counts as lying at
position ``prefix``. The footrule distance is then a constant minus twice the sum, over the
shared pivots, of min(prefix - position in one, prefix - position in the other), so only
shared pivots need visiting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from leadlake.llm.ranking import best_per_query, score_in_blocks

ITEM_ROWS = 4096
QUERY_ROWS = 8192


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; none may be zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    near = vectors @ pivots.T
    some = np.argpartition(-near, min(prefix, near.shape[1] - 1), axis=1)[:, :prefix]
    order = np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable")
    return np.take_along_axis(some, order, 1)


def _block_search(pivots: np.ndarray, prefix: int, k: int, share: float, least: int):
    def search(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [np.zeros(0, np.int64)], "id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if len(items) and len(queries):
            items = items.sort_values("id", kind="stable")
            ids, vectors = items["id"].to_numpy(dtype=np.int64), np.stack(items["vector"].to_numpy()).astype(float)
            orders = _nearest_pivots(_directions(vectors), pivots, prefix)
            lengths = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
            rows = np.repeat(np.arange(len(ids)), orders.shape[1])
            closeness = np.tile(np.arange(prefix, prefix - orders.shape[1], -1), len(ids))
            by_pivot = np.argsort(orders.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots)))[:-1]
            files = list(zip(np.split(rows[by_pivot], ends), np.split(closeness[by_pivot], ends)))
            asked = np.stack(queries["vector"].to_numpy()).astype(float)
            wanted = min(len(ids), max(least, int(np.ceil(share * len(ids)))))
            earlier_first = np.arange(len(ids)) * -1e-9  # decides between copies of a vector only
            for query, vector, order in zip(queries["id"], asked, _nearest_pivots(_directions(asked), pivots, prefix)):
                shared = np.zeros(len(ids), np.int64)
                for position, pivot in enumerate(order):
                    posted, close = files[pivot]
                    shared[posted] += np.minimum(close, prefix - position)
                keys = shared * lengths + earlier_first
                found = np.argpartition(keys, len(ids) - wanted)[len(ids) - wanted:]
                found = found[ids[found] != query]
                scores = (vectors[found] * vector).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["id"].append(ids[found][best])
                out["score"].append(scores[best])
        return pd.DataFrame({c: np.concatenate(v) for c, v in out.items()})

    return search


def usable_vectors(df: DataFrame) -> DataFrame:
    """``id, vector`` of the rows that can be searched: an id, and a vector of finite numbers that isn't all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (df.select(F.col("id").cast("bigint").alias("id"), "vector").dropna()
            .where(finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(items: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 512, prefix: int = 64,
                       share: float = 0.1, least: int = 400) -> DataFrame:
    """The ``k`` items found with the largest inner product for every query, in double precision.

    Both tables have ``id`` BIGINT and ``vector`` ARRAY<FLOAT or DOUBLE>, all vectors of one
    length; other columns are ignored. The index is fitted on ``pivots`` distinct item
    vectors chosen by hash, and holds every item. For each query and block of items, the
    ``share`` of the block nearest by footrule distance, ``least`` at least, is compared
    exactly. Returns ``query_id, rank, id, score``, ties to the smaller id; a query never
    finds rows with its own id. A query id that repeats is asked once, with the first of its
    vectors in order. Null ids and null, zero or non-finite vectors take no part;
    an empty table gives an empty result.
    """
    items = usable_vectors(items)
    queries = usable_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    # Repeated vectors hash alike and would crowd out others, hence the distinct hashes.
    sample = (items.groupBy(F.xxhash64("vector").alias("hash")).agg(F.any_value("vector").alias("vector"))
              .orderBy("hash").limit(pivots).collect())
    chosen = _directions(np.array([row["vector"] for row in sample], dtype=float)) if sample else np.zeros((1, 1))
    search = _block_search(chosen, min(prefix, len(chosen)), k, share, least)
    scored = score_in_blocks(items, queries, search, "query_id bigint, id bigint, score double", ITEM_ROWS, QUERY_ROWS)
    return best_per_query(scored, k).select("query_id", "rank", "id", "score")
