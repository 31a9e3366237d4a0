"""Search in blocks: score every query block against every item block, then merge the best."""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def score_in_blocks(items: DataFrame, queries: DataFrame, score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                    schema: str, item_rows: int, query_rows: int) -> DataFrame:
    """Call ``score(items, queries)`` once for each pair of an item block and a query block.

    Both tables need an ``id`` column; ids are spread over blocks of about ``item_rows``
    and ``query_rows`` rows by hash, so a task holds two blocks whatever the tables' size.
    """
    item_blocks = max(1, math.ceil(items.count() / item_rows))
    query_blocks = max(1, math.ceil(queries.count() / query_rows))

    def spread(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .groupBy("item_block", "query_block"))

    left = spread(items, "item_block", item_blocks, "query_block", query_blocks)
    right = spread(queries, "query_block", query_blocks, "item_block", item_blocks)
    return left.cogroup(right).applyInPandas(score, schema)


def best_per_query(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ``score`` rows of each ``query_id``, ties to the smaller ``id``, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
