"""Funnel reports over the lead table, and the summary that stacks them.

Each report comes from small grouped counts. The standalone reports group the lead table
once each; the summary computes every grouping the seven sections need in a single
``groupingSets`` pass (one scan and one shuffle of the lead table, with partial
aggregation before the shuffle), then derives each section from those few rows.

The reports count "members" in four different ways, kept as the studio reads them:

* conversion by source: has_membership 'V' and membership not presale (null counts);
* trials by source and trial conversion: membership set and not "none" (presale counts);
* membership mix: membership set and neither "none" nor presale;
* coach closures: membership set, any value.

Functions that take ``within`` make the report anew for each value of those columns, such as
an export folder; the counts they are given must have the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadlake.config import FLAG_SET, NONE_MEMBERSHIP, PRESALE, TOTAL
from leadlake.functions.numbers import percent, round_half_even
from leadlake.operators.checkpoint import stored
from leadlake.operators.ordering import with_position
from leadlake.operators.relational import keep_if_any, share_of_total, with_total_row
from leadlake.plans.leads import lead_table
from leadlake.sources.tables import read_report_tables

SUMMARY_COLUMNS = ("section", "position", "label", "n", "converted", "value", "is_total")


# Member definitions --------------------------------------------------------------------

def is_current_member() -> Column:
    """has_membership 'V' and a membership that is not presale; a null membership counts."""
    return (F.col("has_membership") == FLAG_SET) & ~F.col("membership").eqNullSafe(PRESALE)


def is_trial_taker() -> Column:
    return F.col("did_trial") == FLAG_SET


def holds_membership() -> Column:
    """A membership that is set and not "none"; presale counts."""
    return F.col("membership").isNotNull() & (F.col("membership") != NONE_MEMBERSHIP)


def is_paid_membership() -> Column:
    """A membership that is set and neither "none" nor presale."""
    return F.col("membership").isNotNull() & ~F.col("membership").isin(NONE_MEMBERSHIP, PRESALE)


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


# Grouped counts ------------------------------------------------------------------------

def _measures(*names: str) -> list[Column]:
    """Counts of leads, current members, trial takers and trial takers holding a membership."""
    counts = {
        "leads": F.count(F.lit(1)),
        "members": _count_if(is_current_member()),
        "trials": _count_if(is_trial_taker()),
        "trial_members": _count_if(is_trial_taker() & holds_membership()),
    }
    return [counts[n].alias(n) for n in names or counts]


def source_counts(leads: DataFrame, *names: str) -> DataFrame:
    """The named measures per source."""
    return leads.groupBy("source").agg(*_measures(*names))


def membership_counts(leads: DataFrame) -> DataFrame:
    """Leads per paid membership value."""
    return leads.where(is_paid_membership()).groupBy("membership").agg(F.count(F.lit(1)).alias("members"))


def coach_counts(leads: DataFrame) -> DataFrame:
    """Per non-null coaches value: leads and those with any membership."""
    return (leads.where(F.col("coaches").isNotNull()).groupBy("coaches")
            .agg(F.count(F.lit(1)).alias("leads"), F.count("membership").alias("closed")))


def _age_measures() -> list[Column]:
    return [F.sum("age").alias("age_sum"), F.count("age").alias("age_n")]


def funnel_groups(leads: DataFrame, *more: Column, within: Sequence[str] = ()) -> DataFrame:
    """All four groupings of the summary from one grouping-sets aggregation. Every measure is a
    count or a sum, so the groups of two sets of leads can be added up."""
    sets = [[*within, *by] for by in (["source"], ["membership"], ["coaches"], [])]
    return leads.groupingSets(sets, *within, "source", "membership", "coaches").agg(
        F.grouping_id().alias("_gid"),
        *_measures(),
        _count_if(is_paid_membership()).alias("paid"),
        F.count("membership").alias("closed"),
        *_age_measures(),
        *more,
    )


def funnel_counts(g: DataFrame, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The groupings of ``funnel_groups`` one by one.

    Leads without a paid membership or without a coach count as a group of zero, so that each
    report has its total row.
    """
    def coached(c: str) -> Column:
        return F.when(F.col("coaches").isNotNull(), F.col(c)).otherwise(0).cast("bigint").alias(c)

    # grouping_id bits, highest first: source, membership, coaches (1 = aggregated away).
    return {
        "source": g.where(F.col("_gid") == 0b011).select(*within, "source", "leads", "members", "trials", "trial_members"),
        "membership": g.where(F.col("_gid") == 0b101).select(*within, "membership", F.col("paid").alias("members")),
        "coaches": g.where(F.col("_gid") == 0b110).select(*within, "coaches", coached("leads"), coached("closed")),
        "overall": g.where(F.col("_gid") == 0b111).select(*within, "trials", "trial_members", "age_sum", "age_n"),
    }


# Report rows from counts -----------------------------------------------------------------

def _or_total(c: Column) -> Column:
    return F.col("is_total") | c


def source_share_rows(by_source: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    shares = share_of_total(by_source.select(*within, "source", "leads"), "leads", within=within)
    return with_total_row(shares, "source", ["leads"], extra={"pct": F.lit(100.0)}, within=within)


def source_conversion_rows(by_source: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    rows = by_source.select(*within, "source", "leads", "members", percent("members", "leads").alias("pct"))
    return with_total_row(rows, "source", ["leads", "members"], extra={"pct": percent("members", "leads")}, within=within)


def trials_by_source_rows(by_source: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    rows = by_source.select(*within, "source", "trials", F.col("trial_members").alias("members"),
                            percent("trial_members", "trials").alias("pct"))
    return with_total_row(rows, "source", ["trials", "members"], extra={"pct": percent("members", "trials")},
                          within=within).where(_or_total(F.col("trials") > 0))


def membership_mix_rows(by_membership: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    rows = share_of_total(by_membership, "members", within=within)
    return with_total_row(rows, "membership", ["members"],
                          extra_aggs={"pct": F.coalesce(round_half_even(F.sum("pct")), F.lit(0.0))},
                          within=within).where(_or_total(F.col("members") > 0))


def coach_closures_rows(by_coach: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    rows = by_coach.select(*within, "coaches", "leads", "closed", percent("closed", "leads").alias("pct"))
    return with_total_row(rows, "coaches", ["leads", "closed"], extra={"pct": percent("closed", "leads")},
                          within=within).where(_or_total(F.col("coaches").isNotNull()))


def trial_conversion_row(overall: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return overall.select(
        *within,
        F.col("trials").cast("bigint").alias("trials"),
        F.col("trial_members").cast("bigint").alias("members"),
        percent("trial_members", "trials").alias("pct"),
    )


def mean_age_row(overall: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return overall.select(*within, F.try_divide(F.col("age_sum"), F.col("age_n").cast("double")).alias("mean_age"))


# Reports over a lead table -----------------------------------------------------------------

def source_share(leads: DataFrame) -> DataFrame:
    """Leads per source and each source's share of all leads, with a total row."""
    return source_share_rows(source_counts(leads, "leads"))


def source_conversion(leads: DataFrame) -> DataFrame:
    """Per source: leads, current members and the conversion rate, with a total row."""
    return source_conversion_rows(source_counts(leads, "leads", "members"))


def trials_by_source(leads: DataFrame) -> DataFrame:
    """Per source among trial takers: trials, members and the rate, with a total row."""
    takers = leads.where(is_trial_taker())
    return trials_by_source_rows(source_counts(takers, "trials", "trial_members"))


def membership_mix(leads: DataFrame) -> DataFrame:
    """Count and share of each paid membership type, with a total row."""
    return membership_mix_rows(membership_counts(leads))


def coach_closures(leads: DataFrame) -> DataFrame:
    """Per coaches value: leads, leads holding any membership and the closing rate, with a total row."""
    return coach_closures_rows(coach_counts(leads))


def trial_conversion(leads: DataFrame) -> DataFrame:
    """One row: trial takers, those holding a membership and the rate."""
    return trial_conversion_row(leads.agg(*_measures("trials", "trial_members")))


def mean_age(leads: DataFrame) -> DataFrame:
    """One row: the mean of the (already imputed) ages."""
    return mean_age_row(leads.agg(*_age_measures()))


def _section(name: str, rows: DataFrame, label: str, n: str | None, converted: str | None,
             value: str, by_count: bool = True, within: Sequence[str] = ()) -> DataFrame:
    out = rows.select(
        *within,
        F.lit(name).alias("section"),
        F.col(label).cast("string").alias("label"),
        (F.col(n) if n else F.lit(None)).cast("bigint").alias("n"),
        (F.col(converted) if converted else F.lit(None)).cast("bigint").alias("converted"),
        F.col(value).cast("double").alias("value"),
        F.col("is_total"),
    )
    # A section is read by count, largest first, or by label alone.
    return out.withColumn("_by", -F.col("n") if by_count and n else F.lit(0).cast("bigint"))


def summary_report(leads: DataFrame) -> DataFrame:
    """All seven reports as one long table, in the order the studio reads them.

    No rows at all when there are no leads.
    """
    # The few groups are stored, since filters on the grouping would otherwise move below the
    # aggregate and read the lead table once for each section.
    return summary_of_groups(stored(funnel_groups(leads)))


def summary_of_groups(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The summary from the groups of ``funnel_groups``, one for each value of ``within``."""
    c = funnel_counts(groups, within)
    single = F.lit(False).alias("is_total")
    tc = trial_conversion_row(c["overall"], within).select("*", F.lit(None).cast("string").alias("label"), single)
    ma = mean_age_row(c["overall"], within).select("*", F.lit(None).cast("string").alias("label"), single)

    def section(*args, **options) -> DataFrame:
        return _section(*args, **options, within=within)

    sections = [
        section("source_share", source_share_rows(c["source"], within), "source", "leads", None, "pct"),
        section("source_conversion", source_conversion_rows(c["source"], within), "source", "leads", "members", "pct"),
        section("trials_by_source", trials_by_source_rows(c["source"], within), "source", "trials", "members", "pct",
                by_count=False),
        section("membership_mix", membership_mix_rows(c["membership"], within), "membership", "members", None, "pct"),
        section("coach_closures", coach_closures_rows(c["coaches"], within), "coaches", "leads", "closed", "pct"),
        section("trial_conversion", tc, "label", "trials", "members", "pct"),
        section("mean_age", ma, "label", None, None, "mean_age"),
    ]
    out = sections[0].withColumn("_section", F.lit(0))
    for number, rows in enumerate(sections[1:], 1):
        out = out.unionByName(rows.withColumn("_section", F.lit(number)))
    if not within:  # without leads there is no summary, not even totals of zero
        out = keep_if_any(out, c["overall"])
    placed = with_position(out, [F.col(o) for o in (*within, "_section", "is_total", "_by", "label")])
    starts = placed.groupBy(*within, "section").agg((F.min("position") - 1).alias("_start"))
    # One row per section, so it can be broadcast; ``within`` may have any number of values.
    return (placed.join(starts if within else F.broadcast(starts), [*within, "section"])
            .withColumn("position", (F.col("position") - F.col("_start")).cast("int")).select(*within, *SUMMARY_COLUMNS))


# Jobs over a folder of report tables ---------------------------------------------------------

def _leads(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return lead_table(read_report_tables(spark, tables_dir), columns=columns)


def source_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_share(_leads(spark, tables_dir, "source"))


def source_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_conversion(_leads(spark, tables_dir, "source", "membership", "has_membership"))


def trials_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_source(_leads(spark, tables_dir, "source", "membership", "did_trial"))


def membership_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership_mix(_leads(spark, tables_dir, "membership"))


def coach_closures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_closures(_leads(spark, tables_dir, "coaches", "membership"))


def trial_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_conversion(_leads(spark, tables_dir, "membership", "did_trial"))


def mean_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_age(_leads(spark, tables_dir, "age"))


def summary_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_report(_leads(spark, tables_dir, "source", "membership", "coaches", "did_trial", "has_membership", "age"))
