"""Exact top-k search by term-at-a-time accumulation.

Items and queries are sparse rows of integer term weights. Inside a block the items are
inverted into postings (term -> rows, weights). Queries are answered term by term: a
term's weighted postings are scattered into a dense score array with one cell per item,
and the k best cells are then selected by partition. Every item is scored, so nothing is
approximate; the blocks' winners are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from leadlake.llm.ranking import best_per_query, score_in_blocks

ITEM_ROWS = 4096
QUERY_ROWS = 8192
QUERIES_AT_ONCE = 64


def _entries(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (row, term, weight) entries of sparse rows."""
    lengths = rows["terms"].map(len).to_numpy(dtype=np.int64)
    if not lengths.sum():
        return (np.zeros(0, np.int64),) * 3
    return (np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows["terms"].to_numpy()).astype(np.int64),
            np.concatenate(rows["weights"].to_numpy()).astype(np.int64))


def _postings(row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(term, kind="stable")
    terms, starts = np.unique(term[order], return_index=True)
    return dict(zip(terms.tolist(), zip(np.split(row[order], starts[1:]), np.split(weight[order], starts[1:]))))


def _accumulate(items: dict, queries: dict, shape: tuple[int, int], kind: type) -> np.ndarray:
    """Scores of a few queries (rows) against all items of the block (columns)."""
    scores, product = np.zeros(shape, kind), np.empty(shape, kind)
    for term, (asking, asked_weight) in queries.items():
        if term not in items:
            continue
        rows, weights = items[term]
        if 2 * len(rows) > shape[1]:
            # A posting list of most items is added as one full column: no scattered writes.
            column, factor = np.zeros(shape[1], kind), np.zeros(shape[0], kind)
            np.add.at(column, rows, weights.astype(kind))
            np.add.at(factor, asking, asked_weight.astype(kind))
            np.multiply(factor[:, None], column[None, :], out=product)
            scores += product
        else:
            np.add.at(scores, (asking[:, None], rows[None, :]), np.outer(asked_weight, weights).astype(kind))
    return scores


def _block_scores(k: int):
    def score(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "id": [], "score": []}
        items = items.sort_values("id", kind="stable")
        ids = items["id"].to_numpy(dtype=np.int64)
        if not len(ids) or not len(queries):
            return pd.DataFrame(out).astype("int64")
        entries = _entries(items)
        postings = _postings(*entries)
        asked_row, asked_term, asked_weight = _entries(queries)
        # Doubles hold these integer sums exactly below 2^53 and are faster than 64-bit integers.
        most = int(np.abs(entries[2]).max(initial=0))
        total = np.bincount(asked_row, np.abs(asked_weight).astype(float), len(queries)).max(initial=0)
        kind = np.float64 if most * total < 2.0**53 else np.int64
        lowest = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
        query_ids = queries["id"].to_numpy(dtype=np.int64)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            batch = query_ids[start:start + QUERIES_AT_ONCE]
            mine = (asked_row >= start) & (asked_row < start + len(batch))
            scores = _accumulate(postings, _postings(asked_row[mine] - start, asked_term[mine], asked_weight[mine]),
                                 (len(batch), len(ids)), kind)
            first, end = np.searchsorted(ids, batch), np.searchsorted(ids, batch, "right")
            for own, a, b in zip(scores, first, end):
                own[a:b] = lowest
            cut = max(0, len(ids) - k)
            least = np.partition(scores, cut, axis=1)[:, cut]
            for query, own, limit in zip(batch, scores, least):
                above = np.flatnonzero(own > limit)
                chosen = np.concatenate([above, np.flatnonzero(own == limit)[:k - len(above)]])
                chosen = chosen[own[chosen] > lowest]
                out["query_id"].append(np.full(len(chosen), query))
                out["id"].append(ids[chosen])
                out["score"].append(own[chosen].astype(np.int64))
        return pd.DataFrame({c: np.concatenate(v) for c, v in out.items()})

    return score


def exact_top_k(items: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the largest inner product for every query.

    Both tables have ``id`` BIGINT, ``terms`` ARRAY<INT> and ``weights`` ARRAY<BIGINT>
    (same length, weights of a repeated term add up); other columns are ignored. Returns
    ``query_id, rank, id, score`` (all items, if fewer than ``k``). Ties go to the smaller
    id. A query never finds rows with its own id. Rows with a null id or null arrays take
    no part; rows without terms score 0; items that repeat an id count one by one. A query
    id that repeats is asked once, with the first of its rows by terms and weights. An empty table
    gives an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("bigint").alias("id"), "terms", "weights").dropna()

    asked = usable(queries).groupBy("id").agg(F.min(F.struct("terms", "weights")).alias("row")).select("id", "row.*")
    scored = score_in_blocks(usable(items), asked, _block_scores(k),
                             "query_id bigint, id bigint, score bigint", ITEM_ROWS, QUERY_ROWS)
    return best_per_query(scored, k).select("query_id", "rank", "id", "score")
