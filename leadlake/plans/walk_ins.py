"""Walk-ins as the people they are: lines typed without a phone, or with the reception's, placed by name.

Without this, all lines that lack a phone become one lead, and so do all that carry the
reception's number.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadlake.config import DIGIT_RULES, LeadRules
from leadlake.functions.text import WHITESPACE_CLASS, strip_ws
from leadlake.operators.checkpoint import stored
from leadlake.operators.consolidate import finish_state
from leadlake.plans.leads import (
    LEAD_COLUMNS,
    consolidated_from_state,
    finish_leads,
    lead_state,
    one_line_per_file,
    with_state_columns,
)
from leadlake.sources.snapshot import run_folder, write_table
from leadlake.sources.tables import ReportTables, correction_lines, read_report_tables, report_lines

SHARED_BY = 20  # a number that comes with this many names is the reception's, not a person's


def name_key(c: Column | str) -> Column:
    """A name without direction marks, A-Z lower-cased and white space evened out; null if nothing is left."""
    shown = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[\x{200E}\x{200F}]", "")
    lowered = F.translate(shown, string.ascii_uppercase, string.ascii_lowercase)
    return F.nullif(strip_ws(F.regexp_replace(lowered, f"{WHITESPACE_CLASS}+", " ")), F.lit(""))


def placed_lines(tables: ReportTables, rules: LeadRules = DIGIT_RULES, shared_by: int = SHARED_BY) -> DataFrame:
    """All report lines and corrections, with the number of their person as ``phone_key``.

    A line with a whole number of its own keeps it. Any other takes the number of the lines with
    the same name, if they have exactly one. Lines that can't be placed have no key and a
    ``left_out`` reason: no name, unknown name or several people.

    The distinct names of a number are counted after repeats are gone, so the reception's number
    is no hot group. Only lines without a number of their own are matched by name and stored; all
    others are read from their tables again whenever the result is used.
    """
    lines = report_lines(tables, rules)
    if tables.phone_fixes is not None:
        lines = lines.unionByName(correction_lines(tables.phone_fixes, rules), allowMissingColumns=True)
    spark = lines.sparkSession
    lines = lines.withColumns({
        "_number": F.when(F.length("phone_key") == rules.digits_length, F.col("phone_key")),
        "_name": name_key("name"),
    })
    named = stored(lines.select("_number", "_name").where(F.col("_number").isNotNull() & F.col("_name").isNotNull()).distinct())
    # Written as a table, so that Spark knows how small it is before it plans the join with all lines.
    shared = spark.read.parquet(write_table(
        named.groupBy("_number").count().where(F.col("count") >= shared_by).select("_number", F.lit(True).alias("_shared")),
        run_folder(spark, "shared_numbers")))
    lines = lines.join(shared, "_number", "left")
    has_own = F.col("_number").isNotNull() & F.col("_shared").isNull()
    people = (named.join(shared, "_number", "left_anti").groupBy("_name")
              .agg(F.min("_number").alias("_home"), F.count(F.lit(1)).alias("_homes")))
    reason = (F.when(F.col("_name").isNull(), "no name").when(F.col("_homes").isNull(), "unknown name")
              .otherwise("several people"))
    placed = (lines.where(~has_own).join(people, "_name", "left")
              .withColumn("phone_key", F.when(F.col("_homes") == 1, F.col("_home")))
              .withColumn("left_out", F.when(F.col("phone_key").isNull(), reason)))
    own = lines.where(has_own).withColumn("left_out", F.lit(None).cast("string")).drop("_number", "_name", "_shared")
    return own.unionByName(stored(placed.select(own.columns)))


def leads_of_lines(lines: DataFrame, rules: LeadRules = DIGIT_RULES) -> DataFrame:
    """The lead table of typed lines and corrections that have their keys; corrections alone make no leads."""
    kept = with_state_columns(one_line_per_file(lines, rules))
    ages = finish_state(lead_state(kept.where(F.col("age").isNotNull()), ["age"]), [], ["age"])
    leads = finish_leads(consolidated_from_state(lead_state(kept)), rules, LEAD_COLUMNS, ages)
    return leads.limit(0) if lines.where(F.col("source_table") != "phone_fixes").isEmpty() else leads


def place_walk_ins(spark: SparkSession, tables_dir: str, left_out: str | None = None) -> DataFrame:
    """The lead table with walk-ins placed by name; lines that can't be placed are written to ``left_out``."""
    lines = placed_lines(read_report_tables(spark, tables_dir))
    write_table(lines.where(F.col("left_out").isNotNull()), left_out or run_folder(spark, "left_out_lines"))
    return leads_of_lines(lines.where(F.col("left_out").isNull()).drop("left_out"))
