"""Report columns that the rules do not know are merged into the lead table under their own names."""

from dataclasses import replace

from pyspark.sql import functions as F

from leadlake.plans.leads import LEAD_COLUMNS, lead_table
from tests.golden import golden_tables


def _with_unknown(tables):
    lead_rows = tables.lead_rows.withColumns({"club.no": F.col("line_id"), "relevant": F.lit("seen")})
    return replace(tables, lead_rows=lead_rows)


def test_unknown_columns_follow_the_known_ones(spark):
    tables = golden_tables(spark)
    leads = lead_table(_with_unknown(tables))
    assert leads.columns == [*LEAD_COLUMNS, "club.no", "relevant_in_report"]
    rows = leads.collect()
    expected = {}
    for line in tables.lead_rows.select("phone", "line_id").collect():
        expected.setdefault((line.phone or "nan")[-6:], set()).add(str(line.line_id))
    assert {r["phone_key"]: r["club.no"] for r in rows} == {
        r["phone_key"]: ", ".join(sorted(expected[r["phone_key"]])) if r["phone_key"] in expected else None for r in rows}
    assert {tuple(r)[:len(LEAD_COLUMNS)] for r in rows} == {tuple(r) for r in lead_table(tables).collect()}


def test_corrections_do_not_matter_to_unknown_columns(spark):
    tables = _with_unknown(golden_tables(spark))
    without = {r["phone_key"]: r["club.no"] for r in lead_table(replace(tables, phone_fixes=None)).collect()}
    merged = {r["phone_key"]: r["club.no"] for r in lead_table(tables).collect()}
    assert {k: merged[k] for k in without} == without


def test_reports_shuffle_only_the_columns_they_read(spark):
    plan = lead_table(golden_tables(spark), columns=["age"])._jdf.queryExecution().optimizedPlan().toString()
    assert "_first_age" in plan and "source_file" not in plan
