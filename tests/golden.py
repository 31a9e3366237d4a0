"""A small hand-worked set of report tables and the lead table and reports it must give.

All names and phone numbers are made up for the tests.
"""

import datetime as dt

from leadlake.config import LOST, NO_SOURCE, NONE_MEMBERSHIP, PRESALE
from leadlake.sources.tables import ReportTables

EXPORTED = dt.datetime(2024, 10, 1, 9, 0)

LEAD_SCHEMA = ("line_id bigint, file_path string, exported_at timestamp_ntz, created_at string, name string, "
               "phone string, source string, status string, objections string, trial_session string, age string")
TRIAL_SCHEMA = ("line_id bigint, file_path string, exported_at timestamp_ntz, phone string, name string, "
                "trial_date string, coaches string")
MEMBER_SCHEMA = "line_id bigint, file_path string, exported_at timestamp_ntz, phone string, name string, plan string, age string"
MEMBERSHIP_SCHEMA = ("line_id bigint, file_path string, exported_at timestamp_ntz, phone string, name string, "
                     "membership string, end_date string")
FIX_SCHEMA = "phone string, name string, source string"


def golden_tables(spark) -> ReportTables:
    leads_file = "exports/a/all-leads-report.csv"
    lost_file = "exports/a/lost-leads-report (1).csv"
    lead_rows = [
        (1, leads_file, EXPORTED, "05/09/2024", "Ada", "050-1111111", "Website", "open", None, None, "30"),
        (2, leads_file, EXPORTED, "06/09/2024", "Bea", "050-2222222", NO_SOURCE, LOST, "price", None, "10"),
        (3, leads_file, EXPORTED, "31/02/2024", "Cam", "050-3333333", "Instagram", None, None, None, None),
        (4, leads_file, EXPORTED, "08/09/2024", "Dee", "050-4444444", "Instagram", "open", None, None, "20"),
        (5, leads_file, EXPORTED, "09/09/2024", "Eve", None, None, None, None, None, "40"),
        (6, leads_file, EXPORTED, "10/09/2024", "Fay", None, None, None, None, None, "50"),
        (7, lost_file, EXPORTED, "1/9/2024", "Ada", "050-1111111", "whatsapp", LOST, None, None, None),
    ]
    trial_file = "exports/a/trial-classes-report.csv"
    trial_rows = [
        (11, trial_file, EXPORTED, "050-1111111", None, "10/09/2024", "Kim"),
        (12, trial_file, EXPORTED, "050-1111111", None, "02/10/2024", "Lee"),
        (13, trial_file, EXPORTED, "050-2222222", None, "11/09/2024", "Kim"),
        (14, trial_file, EXPORTED, "050-3333333", None, "bad", "Kim"),
        (15, trial_file, EXPORTED, "050-3333333", None, "12/09/2024", "Lee"),
    ]
    member_rows = [
        (21, "exports/a/active-members-report.csv", EXPORTED, "050-1111111", None, "Annual", None),
        (22, "exports/a/inactive-members-report.csv", EXPORTED, "050-2222222", None, NONE_MEMBERSHIP, None),
    ]
    membership_rows = [
        (31, "exports/a/active-memberships-report.csv", EXPORTED, "050-1111111", None, "Monthly", None),
        (32, "exports/a/future-memberships-report.csv", EXPORTED, "050-3333333", None, PRESALE, None),
        (33, "exports/a/expired-memberships-report.csv", EXPORTED, "050-4444444", None, "Old", "30/09/2024"),
        (34, "exports/a/expired-memberships-report.csv", EXPORTED, "050-4444444", None, "Old", "01/12/2024"),
    ]
    fixes = [("52-9444444", "Dot", NO_SOURCE)]
    return ReportTables(
        spark.createDataFrame(lead_rows, LEAD_SCHEMA),
        spark.createDataFrame(trial_rows, TRIAL_SCHEMA),
        spark.createDataFrame(member_rows, MEMBER_SCHEMA),
        spark.createDataFrame(membership_rows, MEMBERSHIP_SCHEMA),
        spark.createDataFrame(fixes, FIX_SCHEMA),
    )
