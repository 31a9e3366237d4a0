"""How the audits divide their work."""

from leadlake.plans import audits
from tests.conftest import tables_dir


def test_the_inventory_counts_the_keys_of_a_file_in_as_many_tasks_as_asked_for(spark, capsys):
    audits.report_file_inventory(spark, tables_dir("odd")).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
