"""Funnel analytics beyond the summary: cohorts, timing, age bands, call lists, churn.

Jobs over the lead table group it on small keys (source, month, band, coach) with partial
aggregation before the shuffle. Jobs over the membership and trial reports key on the
phone; their distinct values per key are deduplicated before they are collected, so a
placeholder phone holding many lines is split over tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from leadlake.config import FLAG_SET, LOST, MEMBERSHIP_ROWS, NONE_MEMBERSHIP, TRIAL_ROWS, YES, NO
from leadlake.functions.dates import month_start, parse_dmy
from leadlake.functions.files import file_stem, report_base
from leadlake.functions.numbers import percent
from leadlake.functions.phones import suffix_key
from leadlake.functions.text import is_blank, joined_or_null, split_tokens, strip_ws
from leadlake.operators.consolidate import consolidate_state
from leadlake.operators.relational import share_of_total
from leadlake.plans.leads import lead_table
from leadlake.plans.reports import holds_membership, is_current_member, is_paid_membership, is_trial_taker
from leadlake.sources.tables import ReportTables, read_report_tables

CURRENT_MEMBERSHIP_REPORTS = ("active-memberships-report", "future-memberships-report")
EXPIRED_MEMBERSHIP_REPORT = "expired-memberships-report"


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _leads(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return lead_table(read_report_tables(spark, tables_dir), columns=columns)


# Over the lead table ---------------------------------------------------------------------

def churn_by_month(leads: DataFrame) -> DataFrame:
    """Leads whose membership is exactly "none", by the month their end date falls in."""
    ended = leads.where(F.col("membership") == NONE_MEMBERSHIP).select(month_start(parse_dmy("end_date")).alias("month"))
    return ended.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("churned"))


def monthly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_by_month(_leads(spark, tables_dir, "membership", "end_date"))


def cohorts(leads: DataFrame) -> DataFrame:
    """Per creation month: leads, trial takers and members, with both rates."""
    g = leads.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("leads"), _count_if(is_trial_taker()).alias("trial_takers"),
        _count_if(F.col("has_membership") == FLAG_SET).alias("members"))
    return g.select("month", "leads", "trial_takers", "members", percent("trial_takers", "leads").alias("trial_pct"),
                    percent("members", "leads").alias("member_pct"))


def cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts(_leads(spark, tables_dir, "created_at", "did_trial", "has_membership"))


def trial_gaps(leads: DataFrame) -> DataFrame:
    """Per source: days from creation to trial, their mean and lower median.

    The median comes from a histogram of (source, gap) counts and a running sum over it,
    so no group's values are ever collected into one task.
    """
    both = leads.where(F.col("created_at").isNotNull() & F.col("trial_date").isNotNull())
    gaps = both.select("source", F.datediff("trial_date", "created_at").alias("gap"))
    hist = gaps.groupBy("source", "gap").agg(F.count(F.lit(1)).alias("n"))
    timed = hist.where(F.col("gap") >= 0)
    w = Window.partitionBy("source").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    ranked = timed.select("source", "gap", "n", F.sum("n").over(w).alias("_cum"),
                          F.sum("n").over(Window.partitionBy("source")).alias("_all"))
    medians = ranked.where(F.col("_cum") * 2 >= F.col("_all")).groupBy("source").agg(
        F.min("gap").cast("int").alias("median_days"))
    stats = hist.groupBy("source").agg(
        F.sum(F.when(F.col("gap") >= 0, F.col("n"))).alias("_timed"),
        F.sum(F.when(F.col("gap") < 0, F.col("n"))).alias("_before"),
        F.sum(F.when(F.col("gap") >= 0, F.col("gap") * F.col("n"))).alias("_gap_sum"),
    )
    out = stats.join(medians, "source", "left")
    return out.select(
        "source", F.coalesce("_timed", F.lit(0)).cast("bigint").alias("timed"),
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("before_creation"),
        F.try_divide(F.col("_gap_sum").cast("double"), F.col("_timed").cast("double")).alias("mean_days"),
        "median_days",
    )


def days_to_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_gaps(_leads(spark, tables_dir, "source", "created_at", "trial_date"))


AGE_BANDS = ((18, "<18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"))


def age_band(age: Column) -> Column:
    """The age band of an age: '<18', '18-24', ..., '55+', or 'unknown' when null."""
    band = F.when(age.isNull(), F.lit("unknown"))
    for upper, name in AGE_BANDS:
        band = band.when(age < upper, F.lit(name))
    return band.otherwise(F.lit("55+"))


def bands(leads: DataFrame) -> DataFrame:
    g = leads.groupBy(age_band(F.col("age")).alias("band")).agg(
        F.count(F.lit(1)).alias("leads"), _count_if(F.col("has_membership") == FLAG_SET).alias("members"))
    return g.select("band", "leads", "members", percent("members", "leads").alias("member_pct"))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands(_leads(spark, tables_dir, "age", "has_membership"))


def followup_list(leads: DataFrame) -> DataFrame:
    """Relevant trial takers holding no membership of any kind."""
    keep = (is_trial_taker() & (F.col("relevant") == YES) & (F.col("has_membership") == "")
            & F.col("membership").isNull())
    return leads.where(keep).select("phone_key", "name", "phone", "source", "created_at", "trial_date", "coaches")


def trial_followup_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup_list(_leads(
        spark, tables_dir, "phone_key", "name", "phone", "source", "created_at", "trial_date",
        "coaches", "did_trial", "relevant", "has_membership", "membership"))


def current_members(leads: DataFrame) -> DataFrame:
    """The leads the conversion report counts as current members."""
    return leads.where(is_current_member()).select("phone_key", "name", "phone", "source", "membership", "source_file")


def current_member_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_members(_leads(
        spark, tables_dir, "phone_key", "name", "phone", "source",
        "membership", "source_file", "has_membership"))


def coach_by_source(leads: DataFrame) -> DataFrame:
    g = leads.where(is_trial_taker()).groupBy("coaches", "source").agg(
        F.count(F.lit(1)).alias("trials"), _count_if(holds_membership()).alias("members"))
    return g.select("coaches", "source", "trials", "members", percent("members", "trials").alias("pct"))


def coach_source_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_by_source(_leads(spark, tables_dir, "coaches", "source", "did_trial", "membership"))


def flag_gaps(leads: DataFrame) -> DataFrame:
    """Leads whose membership flag and membership value disagree."""
    gap = (F.when((F.col("has_membership") == FLAG_SET) & F.col("membership").isNull(), F.lit("flag_without_membership"))
           .when((F.col("has_membership") == "") & is_paid_membership(), F.lit("membership_without_flag")))
    return (leads.select("phone_key", gap.alias("gap"), "membership", "source_file", "name")
            .where(F.col("gap").isNotNull()))


def member_flag_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_gaps(_leads(spark, tables_dir, "phone_key", "has_membership", "membership", "source_file", "name"))


def ever_lost(status: Column) -> Column:
    """True when any ','-separated token of the status, stripped, is the lost literal."""
    return F.coalesce(F.exists(split_tokens(status), lambda t: strip_ws(t) == F.lit(LOST)), F.lit(False))


def win_backs(leads: DataFrame) -> DataFrame:
    g = leads.where(ever_lost(F.col("status"))).groupBy("source").agg(
        F.count(F.lit(1)).alias("lost"), _count_if(F.col("has_membership") == FLAG_SET).alias("won_back"))
    return g.select("source", "lost", "won_back", percent("won_back", "lost").alias("pct"))


def lost_then_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win_backs(_leads(spark, tables_dir, "status", "source", "has_membership"))


def paid_mix_by_source(leads: DataFrame) -> DataFrame:
    g = leads.where(is_paid_membership()).groupBy("source", "membership").agg(F.count(F.lit(1)).alias("members"))
    return share_of_total(g, "members", "source_pct", within=["source"])


def membership_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_mix_by_source(_leads(spark, tables_dir, "source", "membership"))


def statuses(leads: DataFrame) -> DataFrame:
    g = leads.groupBy("status").agg(F.count(F.lit(1)).alias("leads"), F.min("relevant").alias("relevant"))
    return share_of_total(g, "leads").select("status", "leads", "pct", "relevant")


def status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statuses(_leads(spark, tables_dir, "status", "relevant"))


def funnel_by_source(leads: DataFrame) -> DataFrame:
    g = leads.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"), _count_if(is_trial_taker()).alias("trials"),
        _count_if(is_trial_taker() & holds_membership()).alias("trial_members"),
        _count_if(is_current_member()).alias("current_members"))
    return g.select("source", "leads", "trials", "trial_members", "current_members",
                    percent("trials", "leads").alias("trial_pct"), percent("trial_members", "trials").alias("close_pct"))


def source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_by_source(_leads(spark, tables_dir, "source", "did_trial", "membership", "has_membership"))


def relevance(leads: DataFrame) -> DataFrame:
    g = leads.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"), _count_if(F.col("relevant") == YES).alias("relevant_yes"),
        _count_if(F.col("relevant") == NO).alias("relevant_no"), _count_if(F.col("relevant") == "").alias("relevant_unknown"))
    return g.select("source", "leads", "relevant_yes", "relevant_no", "relevant_unknown",
                    percent("relevant_no", "leads").alias("lost_pct"))


def relevance_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relevance(_leads(spark, tables_dir, "source", "relevant"))


def intake_by_month(leads: DataFrame) -> DataFrame:
    g = leads.groupBy(month_start("created_at").alias("month"), "source").agg(F.count(F.lit(1)).alias("leads"))
    return share_of_total(g, "leads", "month_pct", within=["month"])


def monthly_lead_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake_by_month(_leads(spark, tables_dir, "created_at", "source"))


def conversion_by_month(leads: DataFrame) -> DataFrame:
    g = leads.groupBy(month_start("created_at").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("leads"), _count_if(is_current_member()).alias("members"))
    return g.select("month", "source", "leads", "members", percent("members", "leads").alias("pct"))


def source_conversion_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_by_month(_leads(spark, tables_dir, "created_at", "source", "membership", "has_membership"))


# Over the membership and trial reports ----------------------------------------------------

def _membership_lines(tables: ReportTables) -> DataFrame:
    df = tables.reports()[MEMBERSHIP_ROWS]
    return df.select(report_base(file_stem("file_path")).alias("report"), suffix_key("phone").alias("phone_key"),
                     "name", "membership", "end_date", parse_dmy("end_date").alias("end_day"))


def expirations(tables: ReportTables) -> DataFrame:
    lines = _membership_lines(tables).where((F.col("report") == EXPIRED_MEMBERSHIP_REPORT) & F.col("end_day").isNotNull())
    return lines.groupBy(month_start("end_day").alias("month"), "membership").agg(
        F.countDistinct("phone_key").alias("people"), F.count(F.lit(1)).alias("lines"))


def expirations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expirations(read_report_tables(spark, tables_dir))


def coach_load(tables: ReportTables) -> DataFrame:
    df = tables.reports()[TRIAL_ROWS]
    lines = df.select("coaches", month_start(parse_dmy("trial_date")).alias("month"), suffix_key("phone").alias("phone_key"))
    return lines.groupBy("coaches", "month").agg(F.count(F.lit(1)).alias("lines"),
                                                 F.countDistinct("phone_key").alias("people"))


def coach_trial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_load(read_report_tables(spark, tables_dir))


def _membership_kinds(tables: ReportTables) -> DataFrame:
    lines = _membership_lines(tables)
    expired = F.col("report") == EXPIRED_MEMBERSHIP_REPORT
    current = F.col("report").isin(*CURRENT_MEMBERSHIP_REPORTS)
    return lines.groupBy("phone_key").agg(
        _count_if(expired).alias("expired_lines"), _count_if(current).alias("current_lines"),
        F.max(F.when(expired, F.col("end_day"))).alias("last_end"))


def renewed(tables: ReportTables) -> DataFrame:
    kinds = _membership_kinds(tables)
    return kinds.where((F.col("expired_lines") > 0) & (F.col("current_lines") > 0))


def renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewed(read_report_tables(spark, tables_dir)).select("phone_key", "expired_lines", "current_lines", "last_end")


def lapsed(tables: ReportTables) -> DataFrame:
    kinds = _membership_kinds(tables).where((F.col("expired_lines") > 0) & (F.col("current_lines") == 0))
    expired = _membership_lines(tables).where(F.col("report") == EXPIRED_MEMBERSHIP_REPORT)
    texts = consolidate_state(expired, "phone_key", ["membership", "name"])
    out = kinds.join(texts, "phone_key")
    return out.select("phone_key", "last_end", joined_or_null("membership").alias("memberships"),
                      joined_or_null("name").alias("names"))


def lapsed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lapsed(read_report_tables(spark, tables_dir))


def repeat_visits(tables: ReportTables) -> DataFrame:
    df = tables.reports()[TRIAL_ROWS]
    lines = df.select(suffix_key("phone").alias("phone_key"), parse_dmy("trial_date").alias("day"), "coaches")
    days = lines.groupBy("phone_key").agg(F.countDistinct("day").alias("trial_days"), F.min("day").alias("first_trial"),
                                          F.max("day").alias("last_trial"))
    many = days.where(F.col("trial_days") >= 2)
    coaches = consolidate_state(lines, "phone_key", ["coaches"])
    return many.join(coaches, "phone_key").select("phone_key", "trial_days", "first_trial", "last_trial",
                                                  joined_or_null("coaches").alias("coaches"))


def repeat_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_visits(read_report_tables(spark, tables_dir))


def status_periods(lead_rows: DataFrame) -> DataFrame:
    """Each lead's status over time: one row per run of export days on which it stayed the same.

    A day's status joins the distinct statuses exported that day, so a key's window holds
    one row per export day, however many lines the key has.
    """
    lines = lead_rows.where(~is_blank("status")).select(
        suffix_key("phone").alias("phone_key"), F.to_date("exported_at").alias("day"), "status")
    days = lines.groupBy("phone_key", "day").agg(F.array_join(F.array_sort(F.collect_set("status")), ", ").alias("status"))
    by_day = Window.partitionBy("phone_key").orderBy("day")
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(by_day))
    runs = days.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(by_day))
    periods = runs.groupBy("phone_key", "_run").agg(
        F.min("day").alias("valid_from"), F.min("status").alias("status"), F.count(F.lit(1)).alias("observations"))
    next_start = F.lead("valid_from").over(Window.partitionBy("phone_key").orderBy("valid_from"))
    return periods.select("phone_key", "valid_from", next_start.alias("valid_to"), "status", "observations")


def lead_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_periods(read_report_tables(spark, tables_dir).lead_rows)
