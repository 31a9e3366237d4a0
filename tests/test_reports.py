"""Funnel reports and the summary against the reference SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from leadlake.plans import report_sql, reports
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (reports.source_share_job, report_sql.SOURCE_SHARE_SQL),
    (reports.source_conversion_job, report_sql.SOURCE_CONVERSION_SQL),
    (reports.trials_by_source_job, report_sql.TRIALS_BY_SOURCE_SQL),
    (reports.membership_mix_job, report_sql.MEMBERSHIP_MIX_SQL),
    (reports.coach_closures_job, report_sql.COACH_CLOSURES_SQL),
    (reports.trial_conversion_job, report_sql.TRIAL_CONVERSION_SQL),
    (reports.mean_age_job, report_sql.MEAN_AGE_SQL),
    (reports.summary_report_job, report_sql.SUMMARY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_totals_equal_sum_of_rows(spark):
    d = tables_dir("odd")
    for job, cols in [(reports.source_share_job, ["leads"]),
                      (reports.source_conversion_job, ["leads", "members"]),
                      (reports.coach_closures_job, ["leads", "closed"])]:
        df = job(spark, d)
        rows = df.where(~F.col("is_total")).agg(*[F.sum(c).alias(c) for c in cols]).first()
        total = df.where(F.col("is_total")).first()
        for c in cols:
            assert rows[c] == total[c]


def test_trials_total_equals_trial_conversion(spark):
    d = tables_dir("odd")
    total = reports.trials_by_source_job(spark, d).where("is_total").first()
    one = reports.trial_conversion_job(spark, d).first()
    assert (total["trials"], total["members"], total["pct"]) == (one["trials"], one["members"], one["pct"])


def test_summary_equals_standalone_reports(spark):
    d = tables_dir("sf0.001")
    summary = reports.summary_report_job(spark, d)
    share = summary.where("section = 'source_share'").select("label", "n", "value").collect()
    alone = reports.source_share_job(spark, d).select("source", "leads", "pct").collect()
    assert sorted(tuple(r) for r in share) == sorted(tuple(r) for r in alone)
