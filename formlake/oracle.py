"""SQL statements, in DuckDB's dialect, of what queries return, where SQL can state it.

Each statement reads the tables as views under their own names and is kept
beside its query's code; this module only gathers them by query name.
"""

from formlake.operators import answers as A
from formlake.plans import nps as P

ORACLE_SQL: dict[str, str] = {
    "scored_answers": P.SCORED_ANSWERS_SQL,
    "nps_summary": P.NPS_SUMMARY_SQL,
    "nps_of_day": P.NPS_OF_DAY_SQL,
    "nps_cumulative": P.NPS_CUMULATIVE_SQL,
    "nps_daily": P.NPS_DAILY_SQL,
    "nps_watchlist": P.NPS_WATCHLIST_SQL,
    "nps_weekly": P.NPS_WEEKLY_SQL,
    "nps_watch_report": P.NPS_WATCH_REPORT_SQL,
    "super_answers": P.SUPER_ANSWERS_SQL,
    "answer_series": P.ANSWER_SERIES_SQL,
    "answers_per_week": P.ANSWERS_PER_WEEK_SQL,
    "nps_by_hidden_value": P.NPS_BY_HIDDEN_VALUE_SQL,
    "field_answer_counts": P.FIELD_ANSWER_COUNTS_SQL,
    "answers_clean_text": A.ANSWERS_CLEAN_TEXT_SQL,
}
