"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target of words. A source whose target exceeds its size is first taken
whole as often as it fits; the rest of the target is one more, fractional epoch, drawn by
Efraimidis-Spirakis sampling: a document's key is -ln(u) / quality, with u uniform from a
hash of the document, so better documents tend to come first. In key order the sizes are
summed as long as they fit the remaining budget; the document that best fills what is then
left closes the source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadlake.llm.storage import store

DOCUMENTS_PER_BIN = 10_000


def word_count(text: Column) -> Column:
    """Number of words, that is, runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def letter_share(text: Column) -> Column:
    """A simple quality weight from 0.05 to 1: the squared share of letters and blanks in the text."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L} ]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share the total
    size by them. No target exceeds ``most_repeats`` times its source; what is cut there is
    shared again by weight. So target = min(weight * level, cap), with one level for all;
    sorting by cap / weight finds the source at which the level settles.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    rising = Window.orderBy("_fills_at", "_place")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (
        sizes.withColumns({"_place": place, "_weight": turn, "_cap": F.col("source_size") * float(most_repeats),
                           "_total": F.sum("source_size").over(everything)})
        .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        # The first source that the level doesn't fill has the final level; if all are full, none has.
        .withColumn("_settled", F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_place", "_level")))
                    .over(everything)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_weight") * F.col("_settled"), F.col("_cap"))))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (5, 2, 1),
                most_repeats: float = 3.0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` with ``id``, ``draw`` (a
    hash of id and text), ``source, size, source_size, target, repeats`` and ``taken`` (size
    times repeats). ``repeat_documents`` applies it.

    A source's taken sum misses its target by less than the size of one document, mostly by
    very little; a document is taken ``most_repeats`` times at most. Reruns agree, as the
    random numbers are hashes of id and text. A null source is a source of its own. Null
    ids and texts are allowed, repeated rows count one by one, and an empty table gives an
    empty result.

    The running sum over a source is split into bins of about 10,000 documents by key:
    bin totals are summed first, so a source that holds most documents still spreads over
    many tasks.
    """
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), id_column, text_column), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = store(
        docs.select(F.col(source_column).alias("source"), F.xxhash64(id_column, text_column).alias("draw"),
                    F.col(id_column).alias("id"), size.cast("bigint").alias("size"), (-F.log(uniform) / quality).alias("key"),
                    F.monotonically_increasing_id().alias("row")),
        "mix-keys")
    bins = max(1, math.ceil(keyed.count() / DOCUMENTS_PER_BIN))
    # exp(-key) lies in (0, 1) and falls as the key grows, so bins follow key order.
    binned = keyed.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * bins))
    totals = binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    targets = source_targets(totals.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, most_repeats)
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of_source"), F.col("bin").alias("of_bin"), "bin_start", "source_size", "target")
    in_bin = (Window.partitionBy("source", "bin").orderBy("key", "id", "draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-12)
    budget = F.col("target") - epochs * F.col("source_size")
    drawn = store(
        binned.withColumn("running", F.sum("size").over(in_bin))
        .join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin")))
        .withColumns({"is_drawn": F.col("bin_start") + F.col("running") <= budget, "epochs": epochs.cast("int")})
        .select("id", "draw", "row", "source", "size", "source_size", "target", "epochs", "is_drawn"), "mix-drawn")
    gaps = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * (F.col("epochs") + F.col("is_drawn").cast("int")))).alias("gap"))
    left = drawn.where("NOT is_drawn").alias("d").join(gaps.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
    misses = F.abs(F.col("gap") - F.col("size"))
    # Of rows that repeat exactly, one closes the source.
    closing = (left.where(misses < F.col("gap")).groupBy("d.source").agg(F.min(F.struct(misses, "draw", "id", "row")).alias("closes"))
               .select("closes.row"))
    taken_again = (F.col("is_drawn") | F.col("c.row").isNotNull()).cast("int")
    return (drawn.alias("d").join(closing.alias("c"), F.col("d.row") == F.col("c.row"), "left").withColumn("repeats", F.col("epochs") + taken_again)
            .select("d.id", "d.draw", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mixed corpus: every document as many times as ``mix`` (from ``mix_sources``) takes it,
    with the columns of ``docs``. Rows that repeat exactly are all taken as often as the least taken of them."""
    counts = mix.where(F.col("repeats") > 0).groupBy("id", "draw").agg(F.min("repeats").alias("repeats"))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("own_id"),
                       F.xxhash64(id_column, text_column).alias("own_draw"))
    return (rows.join(counts, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_draw") == F.col("draw")))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("document.*"))
