"""Reports on people rather than leads: which channels brought the members, and who is
counted as several leads because a phone is typed in different ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadlake.config import DIGIT_RULES, FLAG_SET, NO_SOURCE
from leadlake.functions.dates import parse_dmy
from leadlake.functions.phones import digits_key, phone_digits, restore_leading_zero, suffix_key
from leadlake.functions.text import clean_source, split_tokens, strip_ws
from leadlake.plans.leads import lead_table
from leadlake.plans.reports import is_current_member
from leadlake.sources.tables import ReportTables, read_report_tables

NUMBER_DIGITS = 9


def channel_credits(tables: ReportTables) -> DataFrame:
    """Members credited to the channels of their lead lines: one row per channel.

    A person's credit of 1 is split equally over the channels of the first day, of the last
    day, and of all days. Lines without a readable date or a channel are no contact.
    """
    members = lead_table(tables, DIGIT_RULES, ["phone_key", "membership", "has_membership"]).where(is_current_member())
    named = F.filter(F.transform(split_tokens(clean_source("source")), strip_ws), lambda c: ~c.isin("", NO_SOURCE))
    contacts = tables.lead_rows.select(
        digits_key("phone", NUMBER_DIGITS).alias("phone_key"), parse_dmy("created_at").alias("day"), F.explode(named).alias("channel"))
    # One row per person and channel, so a placeholder phone's lines shrink before they meet.
    touches = (contacts.where(F.col("day").isNotNull()).groupBy("phone_key", "channel")
               .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
               .join(members.select("phone_key"), "phone_key", "left_semi"))
    person = Window.partitionBy("phone_key")
    on_first = F.col("first_day") == F.min("first_day").over(person)
    on_last = F.col("last_day") == F.max("last_day").over(person)
    marked = touches.select("phone_key", "channel", on_first.cast("int").alias("first"), on_last.cast("int").alias("last"))
    shares = marked.select("channel", (F.col("first") / F.sum("first").over(person)).alias("first_touch"),
                           (F.col("last") / F.sum("last").over(person)).alias("last_touch"),
                           (F.lit(1.0) / F.count("*").over(person)).alias("all_touch"))
    return shares.groupBy("channel").agg(F.count("*").alias("people"),
                                         *[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "all_touch")])


def source_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_credits(read_report_tables(spark, tables_dir))


def split_people(tables: ReportTables) -> DataFrame:
    """Phone numbers that the lead table keeps under several keys, and whether that hides a conversion.

    A conversion is hidden if one of the number's leads took a trial without holding a
    membership, and another holds one without a trial.
    """
    phones = [df.select("phone") for df in tables.reports().values()]
    if tables.phone_fixes is not None:
        phones.append(tables.phone_fixes.select(restore_leading_zero("phone").alias("phone")))
    lines = phones[0]
    for more in phones[1:]:
        lines = lines.unionByName(more)
    typed = (lines.where(F.length(phone_digits("phone")) >= NUMBER_DIGITS)
             .groupBy(digits_key("phone", NUMBER_DIGITS).alias("number"), suffix_key("phone").alias("phone_key"))
             .agg(F.count("*").alias("lines")))
    several = typed.withColumn("_keys", F.count("*").over(Window.partitionBy("number"))).where("_keys > 1")
    leads = lead_table(tables, columns=["phone_key", "did_trial", "has_membership"])
    trial = F.coalesce(F.col("did_trial") == FLAG_SET, F.lit(False))
    member = F.coalesce(F.col("has_membership") == FLAG_SET, F.lit(False))
    return several.join(leads, "phone_key", "left").groupBy("number").agg(
        F.array_sort(F.collect_list("phone_key")).alias("phone_keys"), F.sum("lines").alias("lines"),
        F.count_if(trial).alias("trial_leads"), F.count_if(member).alias("member_leads"),
        (F.bool_or(trial & ~member) & F.bool_or(member & ~trial)).alias("hidden_conversion"))


def people_counted_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_people(read_report_tables(spark, tables_dir))
