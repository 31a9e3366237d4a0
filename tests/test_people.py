"""Channel credits and people kept under several keys, on hand-worked rows."""

from dataclasses import replace

from leadlake.plans.people import channel_credits, split_people
from tests.golden import EXPORTED, LEAD_SCHEMA, MEMBERSHIP_SCHEMA, golden_tables


def test_credit_is_split_over_the_channels_of_a_day(spark):
    tables = golden_tables(spark)
    line = (8, "exports/a/all-leads-report.csv", EXPORTED, "05/09/2024", "Ada", "0501111111", "Radio, Website", None, None, None, None)
    more = spark.createDataFrame([line, (9, *line[1:])], LEAD_SCHEMA)
    rows = channel_credits(replace(tables, lead_rows=tables.lead_rows.unionByName(more))).collect()
    assert sorted(map(tuple, rows)) == [("radio", 1, 0.0, 0.5, 0.5), ("whatsapp", 1, 1.0, 0.5, 0.5)]


def test_a_phone_typed_in_two_ways_hides_a_conversion(spark):
    tables = golden_tables(spark)
    assert split_people(tables).collect() == []
    line = (35, "exports/a/active-memberships-report.csv", EXPORTED, "050-222-2222", "Bea", "Monthly", None)
    more = spark.createDataFrame([line], MEMBERSHIP_SCHEMA)
    rows = split_people(replace(tables, membership_rows=tables.membership_rows.unionByName(more))).collect()
    assert list(map(tuple, rows)) == [("502222222", ["2-2222", "222222"], 4, 1, 1, True)]
