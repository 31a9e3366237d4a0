"""The streamed lead table with only some of its columns, and the source share that follows it."""

from leadlake.plans.leads import lead_table
from leadlake.plans.reports import source_share
from leadlake.sources.snapshot import read_snapshot
from leadlake.streaming.reports import start_lead_refresh
from tests.golden import golden_tables


def test_a_share_needs_only_the_sources_of_the_leads(spark, tmp_path):
    tables, columns = golden_tables(spark), ["phone_key", "source"]
    for name, df in tables.reports().items():
        df.coalesce(1).write.parquet(str(tmp_path / "landing" / name))
    start_lead_refresh(spark, str(tmp_path / "landing"), tables.phone_fixes, str(tmp_path / "state"), str(tmp_path / "leads"),
                       str(tmp_path / "checkpoint"), share_root=str(tmp_path / "share"), columns=columns).awaitTermination()
    assert read_snapshot(spark, str(tmp_path / "state" / "plain")).columns == ["phone_key", "source", "from_report"]
    expected = lead_table(tables, columns=columns)
    assert sorted(read_snapshot(spark, str(tmp_path / "leads")).collect()) == sorted(expected.collect())
    assert set(read_snapshot(spark, str(tmp_path / "share")).collect()) == set(source_share(expected).collect())
