"""Entity consolidation: many report lines per person become one row per key.

Text columns keep their distinct non-null values, dates their earliest value, and
columns such as age the value of the first line in input order that has one.

The plan is built for a skewed key (a placeholder phone can hold a large share of all
lines). Every task first reduces its own lines to one row per key, with the distinct texts,
the earliest dates and the first values among them. Only those rows are shuffled, so a hot
key arrives at its final task as one row from each task, with its repeats gone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from leadlake.functions.text import joined_or_null


def consolidate_state(
    lines: DataFrame,
    key: str,
    text_cols: Sequence[str],
    earliest_cols: Sequence[str] = (),
    first_cols: Mapping[str, Sequence[str]] | None = None,
    any_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per key, with text columns as sorted arrays of distinct values.

    ``first_cols`` maps a column to the ordering columns that pick its first non-null
    value; ``any_cols`` are boolean columns that hold if they hold on any line. The
    arrays make the result mergeable: the state of two batches of lines combines by
    array union, minimum and logical or, which is what an incremental refresh relies on.

    One aggregate does it all, so a line is shuffled once, merged with the other lines of
    its key in the same task.
    """
    firsts = {
        f"_first_{c}": F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("_v")))
        for c, order in (first_cols or {}).items()
    }
    return lines.withColumns(firsts).groupBy(F.col(key).alias(key)).agg(
        *[F.array_sort(F.collect_set(F.col(c).cast(StringType()))).alias(c) for c in text_cols],
        *[F.min(c).alias(c) for c in earliest_cols],
        *[F.min(c).alias(c) for c in firsts],
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in any_cols],
    )


def finish_state(state: DataFrame, text_cols: Sequence[str], first_cols: Sequence[str] = ()) -> DataFrame:
    """Turn a consolidated state into values: arrays joined with ', ' (null if empty),
    first-value structs reduced to their value."""
    values = {c: joined_or_null(F.col(c)) for c in text_cols}
    values |= {c: F.col(f"_first_{c}._v") for c in first_cols}
    return state.withColumns(values).drop(*[f"_first_{c}" for c in first_cols])


def merge_states(old: DataFrame, new: DataFrame, key: str, text_cols: Sequence[str],
                 earliest_cols: Sequence[str] = (), first_cols: Sequence[str] = (),
                 any_cols: Sequence[str] = (), before: str | None = None) -> DataFrame:
    """Combine two consolidated states by key. Merging the same state twice changes nothing.

    ``before`` names a column to add, with a key's old state; it is null if there was none.
    """
    o, n = old.withColumn("_known", F.lit(True)).alias("o"), new.alias("n")
    joined = o.join(n, on=key, how="full_outer")

    def both(c: str):
        return F.col(f"o.{c}"), F.col(f"n.{c}")

    cols = [F.col(key)]
    for c in text_cols:
        a, b = both(c)
        cols.append(F.array_sort(F.array_union(F.coalesce(a, F.array()), F.coalesce(b, F.array())))
                    .cast(old.schema[c].dataType).alias(c))
    for c in earliest_cols:
        a, b = both(c)
        cols.append(F.least(a, b).alias(c))
    for c in first_cols:
        a, b = both(f"_first_{c}")
        cols.append(F.least(a, b).alias(f"_first_{c}"))
    for c in any_cols:
        a, b = both(c)
        cols.append((F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))).alias(c))
    if before:
        was = F.struct(F.col(key), *[F.col(f"o.{c}") for c in old.columns if c != key])
        cols.append(F.when(F.col("o._known"), was).alias(before))
    return joined.select(*cols)


def combine_states(states: Column, text_cols: Sequence[str], earliest_cols: Sequence[str] = (),
                   first_cols: Sequence[str] = (), any_cols: Sequence[str] = ()) -> dict[str, Column]:
    """The columns of one key's state from an array of states of it, in any order and with repeats."""
    def each(c: str) -> Column:
        return F.transform(states, lambda state: state[c])

    return {
        **{c: F.array_sort(F.array_distinct(F.flatten(each(c)))) for c in text_cols},
        **{c: F.array_min(each(c)) for c in [*earliest_cols, *(f"_first_{c}" for c in first_cols)]},
        **{c: F.array_max(each(c)) for c in any_cols},
    }
