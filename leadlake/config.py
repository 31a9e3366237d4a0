"""Constants of the studio's CRM exports and the options of the lead rules.

The literals below are the studio's own words as they appear in the report
exports; every rule that compares text compares against these exact values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

# Status, source and membership literals used by the CRM, and the label of total rows.
NO_SOURCE = "ללא מקור"  # source "no source"
LOST = "סומן כאבוד"  # status "marked lost"
NO = "לא"  # relevance "no"
YES = "כן"  # relevance "yes"
NONE_MEMBERSHIP = "ללא"  # membership or plan "none"
PRESALE = "מנוי פריסייל"  # membership "presale"
TOTAL = "סך הכל"  # label of a total row

# Flag value of a set flag; an unset flag is the empty string.
FLAG_SET = "V"

# Display label of each report kind, keyed by the file stem without its download suffix.
REPORT_LABELS = MappingProxyType(
    {
        "active-members-report": "לקוחות פעילים",
        "active-memberships-report": "מנויים פעילים",
        "converted-leads-report": "מתעניינים שהומרו ללקוחות",
        "all-leads-report": "כל המתעניינים",
        "trial-classes-report": "שיעורי ניסיון",
        "lost-leads-report": "מתעניינים אבודים",
        "inactive-members-report": "לקוחות לא פעילים",
        "future-memberships-report": "מנויים עתידיים",
        "expired-memberships-report": "מנויים שהסתיימו",
    }
)

# Labels whose presence in a lead's source files marks a current (active or future) member.
CURRENT_MEMBERSHIP_LABELS = (
    REPORT_LABELS["active-memberships-report"],
    REPORT_LABELS["future-memberships-report"],
)

# Hebrew CSV headers of the exports, mapped to the column names used throughout the library.
CSV_HEADERS = MappingProxyType(
    {
        "טלפון": "phone",
        "שם": "name",
        "נוצר בתאריך": "created_at",
        "מקור": "source",
        "סטטוס": "status",
        "סיבות התנגדות": "objections",
        "מפגש ניסיון": "trial_session",
        "תאריך": "trial_date",
        "תאריך סיום": "end_date",
        "מנוי": "membership",
        "חברות": "plan",
        "גיל": "age",
        "מאמנים": "coaches",
    }
)

# Texts that a spreadsheet export writes for a missing value.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

# The four report tables and the hand-kept correction table.
LEAD_ROWS = "lead_rows"
TRIAL_ROWS = "trial_rows"
MEMBER_ROWS = "member_rows"
MEMBERSHIP_ROWS = "membership_rows"
PHONE_FIXES = "phone_fixes"
REPORT_TABLES = (LEAD_ROWS, TRIAL_ROWS, MEMBER_ROWS, MEMBERSHIP_ROWS)

# Text columns a report line may carry, in the order of the lead table.
TEXT_COLUMNS = ("name", "phone", "source", "status", "objections", "trial_session",
                "coaches", "plan", "membership", "end_date")

# Column order of the published sheet.
PUBLISHED_COLUMNS = ("created_at", "name", "phone", "source", "status", "objections",
                     "trial_session", "did_trial", "relevant", "has_membership",
                     "membership", "age", "source_file")


@dataclass(frozen=True)
class LeadRules:
    """Options of the lead consolidation.

    key: ``"suffix"`` keys a person on the last ``key_length`` characters of the
    phone as typed; ``"digits"`` keys on the last ``digits_length`` ASCII digits
    and leaves out phones without digits.
    low_age: ages below it are replaced by the mean age of all leads.
    expired_order: ``"text"`` keeps the expired membership line with the greatest
    end date compared as text; ``"date"`` compares the parsed calendar date.
    missing_phone: ``"keep"`` merges all phoneless lines into the lead ``nan``;
    ``"drop"`` leaves them out.
    """

    key: str = "suffix"
    key_length: int = 6
    digits_length: int = 9
    low_age: float = 13.0
    expired_order: str = "text"
    missing_phone: str = "keep"
    labels: MappingProxyType = field(default=REPORT_LABELS)


DEFAULT_RULES = LeadRules()
DIGIT_RULES = LeadRules(key="digits")
