"""Results do not depend on the session time zone.

The jobs parse times as UTC and bucket them by epoch microseconds, so under a
session zone with daylight saving (and one with a half-hour offset) they must
return the same instants and dates as under UTC.
"""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from eventframe.plans import event_log as E
from eventframe.plans import event_log_sql as ES
from eventframe.plans import line_feed as L
from eventframe.plans import line_feed_sql as LS
from eventframe.plans import local_times as T
from eventframe.plans import local_times_sql as TS

CASES = [
    (E.tumbling_counts, ES.TUMBLING_COUNTS, ["event_log"]),
    (E.sliding_counts, ES.SLIDING_COUNTS, ["event_log"]),
    (E.session_counts, ES.SESSION_COUNTS, ["event_log"]),
    (E.hourly_active_keys, ES.HOURLY_ACTIVE_KEYS, ["event_log"]),
    (E.daily_session_summary, ES.DAILY_SESSION_SUMMARY, ["event_log"]),
    (E.top_keys_daily, ES.TOP_KEYS_DAILY, ["event_log"]),
    (E.event_log_normalize, ES.EVENT_LOG_NORMALIZE, ["event_log"]),
    (E.parameterized_window_counts, ES.PARAMETERIZED_WINDOW_COUNTS, ["event_log"]),
    (L.line_arrival_lag, LS.LINE_ARRIVAL_LAG, ["line_feed"]),
    (T.local_time_sessions, TS.LOCAL_TIME_SESSIONS, ["local_times"]),
    (T.local_hour_counts, TS.LOCAL_HOUR_COUNTS, ["local_times"]),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_any_session_zone(spark, sf001, zone, job, sql, tables):
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_matches_sql(job(spark, sf001), sql, sf001, tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
