"""The lead table and its intermediate steps against the reference SQL."""

import pytest

from leadlake.plans import lead_sql
from leadlake.plans.leads import build_lead_table, consolidate_leads_job, lead_table_by_digits
from tests.conftest import assert_same_rows, tables_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_consolidate_leads(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(consolidate_leads_job(spark, d), lead_sql.CONSOLIDATE_LEADS_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_lead_table(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(build_lead_table(spark, d), lead_sql.LEAD_TABLE_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lead_table_by_digits(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(lead_table_by_digits(spark, d), lead_sql.LEAD_TABLE_BY_DIGITS_SQL, d)


def test_phone_key_unique(spark):
    df = build_lead_table(spark, tables_dir("odd"))
    assert df.count() == df.select("phone_key").distinct().count()
