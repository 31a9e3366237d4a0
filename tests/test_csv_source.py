"""Reading a folder of CSV exports with differing headers, through the lead table."""

import os
import tempfile

from leadlake.config import LOST, NO_SOURCE, NONE_MEMBERSHIP, PRESALE
from leadlake.plans.leads import lead_table
from leadlake.sources.csv_reports import read_report_folder

H = {"created_at": "נוצר בתאריך", "name": "שם", "phone": "טלפון", "source": "מקור", "status": "סטטוס",
     "objections": "סיבות התנגדות", "trial_session": "מפגש ניסיון", "age": "גיל", "trial_date": "תאריך",
     "coaches": "מאמנים", "plan": "חברות", "membership": "מנוי", "end_date": "תאריך סיום"}

# Made-up exports for the test: the hand-worked example, with a byte-order mark, a doubled
# quote, a line break inside a field, a different column order and an 'NA' value.
FILES = {
    "all-leads-report.csv": "﻿" + ",".join(H[c] for c in ["created_at", "name", "phone", "source", "status",
                                                                   "objections", "trial_session", "age"]) + "\n"
    "05/09/2024,Ada,050-1111111,Website,open,,,30\n"
    f"06/09/2024,Bea,050-2222222,{NO_SOURCE},{LOST},\"price, \"\"too\"\"\nhigh\",,10\n"
    "31/02/2024,Cam,050-3333333,Instagram,,,,NA\n"
    "08/09/2024,Dee,050-4444444,Instagram,open,,,20\n"
    "09/09/2024,Eve,,,,,,40\n"
    "10/09/2024,Fay,,,,,,50\n",
    "lost-leads-report (1).csv": ",".join(H[c] for c in ["phone", "name", "created_at", "source", "status"]) + "\n"
    f"050-1111111,Ada,1/9/2024,whatsapp,{LOST}\n",
    "trial-classes-report.csv": ",".join(H[c] for c in ["phone", "trial_date", "coaches"]) + "\n"
    "050-1111111,10/09/2024,Kim\n050-1111111,02/10/2024,Lee\n050-2222222,11/09/2024,Kim\n"
    "050-3333333,bad,Kim\n050-3333333,12/09/2024,Lee\n",
    "active-memberships-report.csv": f"{H['phone']},{H['membership']}\n050-1111111,Monthly\n",
    "active-members-report.csv": f"{H['phone']},{H['plan']}\n050-1111111,Annual\n",
    "future-memberships-report.csv": f"{H['phone']},{H['membership']}\n050-3333333,{PRESALE}\n",
    "inactive-members-report.csv": f"{H['phone']},{H['plan']}\n050-2222222,{NONE_MEMBERSHIP}\n",
    "expired-memberships-report.csv": f"{H['phone']},{H['membership']},{H['end_date']}\n"
    "050-4444444,Old,30/09/2024\n050-4444444,Old,01/12/2024\n",
}


def test_csv_folder_gives_the_golden_leads(spark):
    folder = tempfile.mkdtemp(prefix="leadlake-csv-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    fixes = os.path.join(tempfile.mkdtemp(prefix="leadlake-fix-"), "resource_fix.csv")
    with open(fixes, "w", encoding="utf-8") as fh:
        fh.write(f"{H['phone']},{H['name']},{H['source']}\n52-9444444,Dot,{NO_SOURCE}\n")
    leads = {r["phone_key"]: r for r in lead_table(read_report_folder(spark, folder, fixes)).collect()}
    assert sorted(leads) == ["111111", "222222", "333333", "444444", "nan"]
    assert leads["111111"]["source"] == "whatsapp, whatsapp"
    assert leads["222222"]["objections"] == 'price, "too"\nhigh'
    assert leads["222222"]["age"] == 25.0 and leads["333333"]["age"] is None
    assert leads["444444"]["name"] == "Dee, Dot" and leads["444444"]["end_date"] == "30/09/2024"
    assert leads["111111"]["membership"] == "Annual, Monthly"
    assert [leads[k]["did_trial"] for k in sorted(leads)] == ["V", "V", "V", "", ""]
    assert [leads[k]["has_membership"] for k in sorted(leads)] == ["V", "", "V", "", ""]
