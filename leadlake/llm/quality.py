"""Quality classifier: perplexity under a modified Kneser-Ney character model of trusted text.

The n-grams of all trusted texts are counted, and the model is computed from the counts by
joins in Spark, order by order. It is stored in shards. Documents are scored where they
are: a task runs the shards past its texts, highest order first, and only positions whose
n-gram was not found go on to the next lower order. So no text is shuffled, and a task holds
a few shards whatever the model's size.

Part of the trusted texts is held out of the counts. Their perplexities give each language's
limit, a high quantile; documents above the limit of their language are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, functions as F

from leadlake.llm.hashing import KeyTable
from leadlake.llm.storage import shared_files, store
from leadlake.sources.snapshot import run_folder

ORDER = 5
SHARD_ROWS = 1 << 20
TEXTS_AT_ONCE = 500
HELD_OUT = 5
_START = "\n"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in one array, each text with its white space joined and preceded by
    ORDER - 1 start marks; and the number of the text at each position, -1 at the marks."""
    clean = [" ".join((t or "").split()) for t in texts]
    points = np.frombuffer("".join(_START * (ORDER - 1) + t for t in clean).encode("utf-32-le"), "<u4").astype(np.uint64)
    of_text = np.repeat(np.arange(len(texts)), [len(t) + ORDER - 1 for t in clean])
    return points, np.where(points == ord(_START), -1, of_text)


def _gram_keys(points: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters from each position on (of rows, if ``points`` has two dimensions)."""
    count = points.shape[-1] - size + 1
    keys = np.full((*points.shape[:-1], max(count, 0)), size, np.uint64)
    for step in range(size):
        keys = (keys ^ points[..., step:step + count]) * _FACTOR
        keys ^= keys >> np.uint64(29)
    return keys


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            points, of_text = _characters(batch["text"].iloc[start:start + TEXTS_AT_ONCE].tolist())
            ends = np.flatnonzero(of_text >= 0)
            if len(ends):
                firsts = ends - (ORDER - 1)
                _, at, n = np.unique(_gram_keys(points, ORDER)[firsts], return_index=True, return_counts=True)
                grams = points[firsts[at][:, None] + np.arange(ORDER)].astype("<u4").tobytes().decode("utf-32-le")
                yield pd.DataFrame({"gram": [grams[i:i + ORDER] for i in range(0, len(grams), ORDER)], "n": n})


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many n-grams occur once to four times."""
    n = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    # With too few n-grams for the formula, the discount stays within its bounds.
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else i / 2, 0.1), i - 0.1) for i in (1, 2, 3)]


def kneser_ney(grams: DataFrame) -> DataFrame:
    """The model of all orders from the counts ``gram, n`` of its highest one.

    Returns ``size, gram, value, is_weight``: ln P(last character | the others), interpolated
    with all lower orders; or, for contexts, the ln of the weight that unseen characters
    give to the next lower order. Lower orders count in how many different n-grams a
    shorter one continues.
    """
    levels = {ORDER: grams}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = store(levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    characters = levels[1].count() + 1
    # Below single characters all are equally likely.
    lower = None
    model = None
    for size in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(levels[size])
        context = F.substring("gram", 1, size - 1)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        contexts = levels[size].groupBy(context.alias("context")).agg((F.sum(discount) / F.sum("n")).alias("weight"), F.sum("n").alias("total"))
        rows = levels[size].withColumns({"context": context, "shorter": F.substring("gram", 2, size - 1)}).join(contexts, "context")
        rows = rows.withColumn("p_lower", F.lit(1 / characters)) if lower is None else rows.join(lower, "shorter")
        rows = store(rows.select("gram", ((F.col("n") - discount) / F.col("total") + F.col("weight") * F.col("p_lower")).alias("p")), "gram-model")
        lower = rows.select(F.col("gram").alias("shorter"), F.col("p").alias("p_lower"))
        part = rows.select(F.lit(size).alias("size"), "gram", F.log("p").alias("value"), F.lit(False).alias("is_weight")).unionByName(
            contexts.select(F.lit(size - 1).alias("size"), F.col("context").alias("gram"), F.log("weight").alias("value"), F.lit(True).alias("is_weight")))
        model = part if model is None else model.unionByName(part)
    return model


def train(trusted: DataFrame, text_column: str = "text") -> tuple[str, dict[tuple[int, bool], int], float]:
    """Train on all texts of ``trusted``; returns the model's folder, its shards of each kind, and the
    ln of the probability of a character that never occurs."""
    spark = trusted.sparkSession
    grams = store(trusted.select(F.col(text_column).alias("text")).dropna().mapInPandas(_count_grams, "gram string, n bigint")
                  .groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    model = store(kneser_ney(grams), "gram-model")
    rows = {(r["size"], r["is_weight"]): r["count"] for r in model.groupBy("size", "is_weight").count().collect()}
    shards = {kind: math.ceil(n / SHARD_ROWS) for kind, n in rows.items()}
    most = max(shards.values(), default=1)
    count = F.coalesce(*[F.when((F.col("size") == s) & (F.col("is_weight") == w), F.lit(n)) for (s, w), n in shards.items()], F.lit(1))
    folder = run_folder(spark, "gram-shards")
    (model.withColumn("shard", F.pmod(F.xxhash64("gram"), count).cast("int")).repartition(2 * ORDER * most, "size", "is_weight", "shard")
     .write.partitionBy("size", "is_weight", "shard").parquet(folder))
    return folder, shards, -math.log(rows.get((1, False), 0) + 1)


@lru_cache(maxsize=12)
def _shard(folder: str, size: int, is_weight: bool, shard: int) -> tuple[KeyTable, np.ndarray]:
    system, path = shared_files(f"{folder}/size={size}/is_weight={str(is_weight).lower()}/shard={shard}")
    table = pq.read_table(path, filesystem=system, columns=["gram", "value"], partitioning=None)
    points = np.frombuffer("".join(table["gram"].to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64).reshape(-1, size)
    return KeyTable(_gram_keys(points, size).ravel()), np.append(table["value"].to_numpy(), np.nan)


def _find(keys: np.ndarray, model: tuple, size: int, is_weight: bool) -> np.ndarray:
    """The model's value for each key, NaN where it has none."""
    folder, shards, _ = model
    values = np.full(len(keys), np.nan)
    for shard in range(shards.get((size, is_weight), 0)):
        table, value = _shard(folder, size, is_weight, shard)
        found = value[table.find(keys)]
        values = np.where(np.isnan(found), values, found)
    return values


def _log_perplexities(texts: list[str | None], model: tuple) -> np.ndarray:
    points, of_text = _characters(texts)
    ends = np.flatnonzero(of_text >= 0)
    total, open_ends, so_far = np.zeros(len(points)), ends, np.zeros(len(ends))
    for size in range(ORDER, 0, -1):
        found = _find(_gram_keys(points, size)[open_ends - size + 1], model, size, False)
        seen = ~np.isnan(found)
        total[open_ends[seen]] = so_far[seen] + found[seen]
        open_ends, so_far = open_ends[~seen], so_far[~seen]
        if size > 1 and len(open_ends):
            so_far = so_far + np.nan_to_num(_find(_gram_keys(points, size - 1)[open_ends - size + 1], model, size - 1, True))
    total[open_ends] = so_far + model[2]
    length = np.bincount(of_text[ends], minlength=len(texts))
    with np.errstate(invalid="ignore"):
        return -np.bincount(of_text[ends], total[ends], len(texts)) / length


def perplexity(model: tuple, text: Column | str) -> Column:
    """The perplexity per character of a whole text; null for a text that is null or blank."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [_log_perplexities(batch.iloc[i:i + TEXTS_AT_ONCE].tolist(), model) for i in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pd.Series(np.exp(np.concatenate(parts)) if parts else [], dtype=float)

    return F.nanvl(score(text), F.lit(None).cast("double"))


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, id_column: str = "doc_id",
             text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``id, language, perplexity, threshold, is_good`` of every row of ``docs``.

    ``trusted`` has the ids of documents whose text is known to be good; four fifths of them,
    by a hash of the id, train the model, and the others set the limits: the ``quantile`` of
    their perplexities in each language. A language without such documents,
    null among them, takes the largest limit of all. A text that is null or blank has a null
    perplexity and is not good. Without any trusted text nothing can be told, and all other
    texts are good. Repeated rows are judged alike; an empty table gives an empty result.
    """
    ids = trusted.select(F.col(id_column).alias("trusted_id")).dropna().distinct()
    rows = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    # Trusted ids grow with the corpus, so they are never broadcast.
    known = rows.select("id", "text").where(~held_out).hint("merge").join(ids, F.col("id") == F.col("trusted_id"), "left_semi")
    scored = store(rows.select("id", "language", perplexity(train(known), "text").alias("perplexity")), "perplexities")
    limits = (scored.where(held_out).join(ids, F.col("id") == F.col("trusted_id"), "left_semi").groupBy("language")
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit")))
    largest = limits.agg(F.max("limit").alias("largest"))
    named = limits.withColumnRenamed("language", "of_language")
    return (scored.join(named, F.col("language") == F.col("of_language"), "left").crossJoin(F.broadcast(largest))
            .withColumn("threshold", F.coalesce("limit", "largest"))
            .select("id", "language", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("is_good")))
