"""Reference SQL for the jobs of :mod:`eventframe.plans.event_activity`, in DuckDB's dialect."""

from eventframe.plans.event_log_sql import SESSIONS_FROM_VALID, VALID_EVENTS
from eventframe.plans.line_feed_sql import PARSED_LINES

EVENTS_WITH_SESSION = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID}
SELECT event_id, timezone('UTC', t) AS event_time,
       timezone('UTC', min(t) OVER (PARTITION BY event_id, sid)) AS window_start,
       sid::BIGINT AS session_no, row_number() OVER (PARTITION BY event_id, sid ORDER BY t) AS position
FROM numbered
"""

# The number open can only reach a new peak where a session starts or an hour begins.
PEAK_OPEN_SESSIONS = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID},
hours AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('hour', ws), date_trunc('hour', we - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
  FROM sessions
),
moments AS (SELECT h AS m FROM hours UNION SELECT ws FROM sessions),
open AS (
  SELECT m, (SELECT count(*) FROM sessions WHERE ws <= m) - (SELECT count(*) FROM sessions WHERE we <= m) AS n FROM moments
)
SELECT timezone('UTC', date_trunc('hour', m)) AS hour_start, n AS peak_open, timezone('UTC', m) AS peak_at
FROM open QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', m) ORDER BY n DESC, m) = 1
"""

KEY_RETENTION = f"""
WITH {VALID_EVENTS},
days AS (SELECT DISTINCT event_id, t::DATE AS day FROM valid WHERE event_id IS NOT NULL),
firsts AS (SELECT *, min(day) OVER (PARTITION BY event_id) AS first_day FROM days),
cohorts AS (SELECT first_day, count(DISTINCT event_id) AS keys FROM firsts GROUP BY first_day)
SELECT first_day, day - first_day AS days_later, count(*) AS active_keys, count(*) / any_value(keys) AS share
FROM firsts JOIN cohorts USING (first_day) GROUP BY first_day, day
"""

SESSION_PAGE_INDEX = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID},
placed AS (SELECT *, row_number() OVER (ORDER BY n DESC, ws, event_id NULLS FIRST) - 1 AS place FROM sessions)
SELECT place // 10 + 1 AS page, arg_min(struct_pack(e := event_id), place).e AS event_id,
       timezone('UTC', arg_min(ws, place)) AS window_start, arg_min(n, place) AS n, count(*) AS sessions
FROM placed GROUP BY place // 10
"""

CROSS_SOURCE_SESSIONS = f"""
WITH {PARSED_LINES}, {VALID_EVENTS.replace("ev AS", "log AS").replace("FROM ev ", "FROM log ")},
joint AS (
  SELECT event_id AS k, timezone('UTC', t) AS t, 1 AS a, 0 AS b, 0 AS c FROM valid
  UNION ALL SELECT session_id, event_time, 0, 1, 0 FROM lines WHERE reason IS NULL
  UNION ALL SELECT event_key, timezone(zone, local_time), 0, 0, 1 FROM local_times
  WHERE local_time IS NOT NULL AND zone IN (SELECT name FROM pg_timezone_names())
),
opens AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY k ORDER BY t) + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS o FROM joint
),
numbered AS (SELECT *, sum(o) OVER (PARTITION BY k ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM opens)
SELECT k AS client_key, min(t) AS window_start, max(t) + INTERVAL 5 MINUTE AS window_end,
       sum(a)::BIGINT AS log_events, sum(b)::BIGINT AS line_events, sum(c)::BIGINT AS device_events
FROM numbered GROUP BY k, sid
"""

LOCAL_CLOCK_ACTIVITY = f"""
WITH {VALID_EVENTS},
homes AS (
  SELECT event_key, zone FROM local_times
  WHERE event_key IS NOT NULL AND zone IN (SELECT name FROM pg_timezone_names())
  GROUP BY event_key, zone QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY count(*) DESC, zone) = 1
),
clocks AS (SELECT event_id, zone, timezone(zone, timezone('UTC', t)) AS c FROM valid LEFT JOIN homes ON event_id = event_key)
SELECT zone, isodow(c)::INT AS weekday, hour(c)::INT AS hour, count(*) AS n, count(DISTINCT event_id) AS clients
FROM clocks GROUP BY ALL
"""
