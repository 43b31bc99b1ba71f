"""Every batch job with reference SQL, compared with DuckDB on two table folders.

``sf0.01`` is the regular data; ``odd`` holds the same tables with extra
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from eventframe.plans import event_activity as A
from eventframe.plans import event_activity_sql as AS
from eventframe.plans import event_log as E
from eventframe.plans import event_log_sql as ES
from eventframe.plans import inbound as I
from eventframe.plans import inbound_sql as IS
from eventframe.plans import line_feed as L
from eventframe.plans import line_feed_sql as LS
from eventframe.plans import local_times as T
from eventframe.plans import local_times_sql as TS
from eventframe.plans import session_table as D
from eventframe.plans import session_table_sql as DS
from eventframe.plans import staff as S
from eventframe.plans import staff_history as H
from eventframe.plans import staff_history_sql as HS
from eventframe.plans import staff_sql as SS

EV = ["event_log"]
LF = ["line_feed"]
ST = ["staff"]
SC = ["staff", "staff_changes"]
IN = ["inbound_records"]
LT = ["local_times"]

CASES = [
    (E.event_log_typed_load, ES.EVENT_LOG_TYPED_LOAD, EV),
    (E.event_log_normalize, ES.EVENT_LOG_NORMALIZE, EV),
    (E.event_log_quality, ES.EVENT_LOG_QUALITY, EV),
    (E.tumbling_counts, ES.TUMBLING_COUNTS, EV),
    (E.sliding_counts, ES.SLIDING_COUNTS, EV),
    (E.session_counts, ES.SESSION_COUNTS, EV),
    (E.session_counts_distinct, ES.SESSION_COUNTS_DISTINCT, EV),
    (E.window_report, ES.WINDOW_REPORT, EV),
    (E.key_session_stats, ES.KEY_SESSION_STATS, EV),
    (E.daily_session_summary, ES.DAILY_SESSION_SUMMARY, EV),
    (E.session_pages, ES.SESSION_PAGES, EV),
    (E.gap_profile, ES.GAP_PROFILE, EV),
    (E.event_log_session_gaps_by_key, ES.SESSION_GAPS_BY_KEY, EV),
    (E.hourly_active_keys, ES.HOURLY_ACTIVE_KEYS, EV),
    (E.top_keys_daily, ES.TOP_KEYS_DAILY, EV),
    (E.key_skew_report, ES.KEY_SKEW_REPORT, EV),
    (E.parameterized_window_counts, ES.PARAMETERIZED_WINDOW_COUNTS, EV),
    (A.events_with_session, AS.EVENTS_WITH_SESSION, EV),
    (A.peak_open_sessions, AS.PEAK_OPEN_SESSIONS, EV),
    (A.key_retention, AS.KEY_RETENTION, EV),
    (A.session_page_index, AS.SESSION_PAGE_INDEX, EV),
    (A.cross_source_sessions, AS.CROSS_SOURCE_SESSIONS, ["event_log", "line_feed", "local_times"]),
    (A.local_clock_activity, AS.LOCAL_CLOCK_ACTIVITY, ["event_log", "local_times"]),
    (L.parse_event_lines, LS.PARSE_EVENT_LINES, LF),
    (L.bad_lines, LS.BAD_LINES, LF),
    (L.line_feed_quality, LS.LINE_FEED_QUALITY, LF),
    (L.resent_lines, LS.RESENT_LINES, LF),
    (L.line_arrival_lag, LS.LINE_ARRIVAL_LAG, LF),
    (L.line_session_counts_batch, LS.LINE_SESSION_COUNTS_BATCH, LF),
    (L.strict_line_batches, LS.STRICT_LINE_BATCHES, LF),
    (D.session_daily_corrections, DS.SESSION_DAILY_CORRECTIONS, LF),
    (H.staff_history, HS.STAFF_HISTORY, SC),
    (H.payroll_by_day, HS.PAYROLL_BY_DAY, SC),
    (S.staff_table_roundtrip, SS.STAFF_TABLE_ROUNDTRIP, ST),
    (S.paginate_second_row, SS.PAGINATE, ST),
    (S.parameterized_page, SS.PARAMETERIZED_PAGE, ST),
    (S.parameterized_filter, SS.PARAMETERIZED_FILTER, ST),
    (S.lateral_alias, SS.LATERAL_ALIAS, ST),
    (S.pay_totals, SS.PAY_TOTALS, ST),
    (S.default_keyword, SS.DEFAULT_KEYWORD, ST),
    (S.default_omitted, SS.DEFAULT_OMITTED, ST),
    (S.default_evolution, SS.DEFAULT_EVOLUTION, SC),
    (S.default_formats, SS.DEFAULT_FORMATS, ST),
    (S.staff_changes_latest, SS.STAFF_CHANGES_LATEST, ["staff_changes"]),
    (S.staff_changes_rejects, SS.STAFF_CHANGES_REJECTS, ["staff_changes"]),
    (S.staff_apply_changes, SS.STAFF_APPLY_CHANGES, SC),
    (I.conform_reorder, IS.CONFORM_REORDER, IN),
    (I.conform_prune_cast, IS.CONFORM_PRUNE_CAST, IN),
    (I.positional_names, IS.POSITIONAL_NAMES, IN),
    (I.inbound_conform_append, IS.INBOUND_CONFORM_APPEND, IN),
    (I.member_master, IS.MEMBER_MASTER, IN),
    (T.local_time_sessions, TS.LOCAL_TIME_SESSIONS, LT),
    (T.local_hour_counts, TS.LOCAL_HOUR_COUNTS, LT),
    (T.ntz_roundtrip, TS.NTZ_ROUNDTRIP, LT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, tables):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir, tables)
