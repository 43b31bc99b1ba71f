"""Reference SQL for the event-log jobs, in DuckDB's dialect.

Each constant states what one job of :mod:`eventframe.plans.event_log`
returns, over the tables registered as views under their own names.  The test
suite runs them with DuckDB and compares the rows with the Spark jobs.
Instants come out as ``TIMESTAMPTZ`` in UTC, like Spark's ``TIMESTAMP``.
"""

# Valid event rows: the time text, trimmed, must be a real
# YYYY-MM-DD HH:MM:SS[.f{1,6}] date-time with a space or T; read as UTC.
VALID_EVENTS = r"""
ev AS (
  SELECT event_id,
         TRY_CAST(NULLIF(regexp_extract(time_received,
           '^\s*(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)\s*$', 1), '')
           AS TIMESTAMP) AS t
  FROM event_log
),
valid AS (SELECT event_id, t FROM ev WHERE t IS NOT NULL)
"""

# 5-minute-gap sessions of the valid rows, from the relation named `valid`.
SESSIONS_FROM_VALID = """
opens AS (
  SELECT event_id, t,
         CASE WHEN t <= lag(t) OVER (PARTITION BY event_id ORDER BY t) + INTERVAL 300 SECOND
              THEN 0 ELSE 1 END AS o
  FROM valid
),
numbered AS (
  SELECT event_id, t,
         sum(o) OVER (PARTITION BY event_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM opens
),
sessions AS (
  SELECT event_id, min(t) AS ws, max(t) + INTERVAL 300 SECOND AS we, count(*) AS n
  FROM numbered GROUP BY event_id, sid
)
"""


def _tz(expr: str) -> str:
    return f"timezone('UTC', {expr})"


TUMBLING_COUNTS = f"""
WITH {VALID_EVENTS}
SELECT event_id, {_tz("b")} AS window_start, {_tz("b + INTERVAL 10 MINUTE")} AS window_end, count(*) AS n
FROM (SELECT event_id, time_bucket(INTERVAL 10 MINUTE, t, TIMESTAMP '1970-01-01') AS b FROM valid)
GROUP BY event_id, b
"""

SLIDING_COUNTS = f"""
WITH {VALID_EVENTS}
SELECT event_id, {_tz("b")} AS window_start, {_tz("b + INTERVAL 10 MINUTE")} AS window_end, count(*) AS n
FROM (SELECT event_id,
             time_bucket(INTERVAL 5 MINUTE, t, TIMESTAMP '1970-01-01') - i * INTERVAL 5 MINUTE AS b
      FROM valid, (VALUES (0), (1)) v(i))
GROUP BY event_id, b
"""

SESSION_COUNTS = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID}
SELECT event_id, {_tz("ws")} AS window_start, {_tz("we")} AS window_end, n FROM sessions
"""

SESSION_COUNTS_DISTINCT = (
    """
WITH distinct_rows AS (SELECT DISTINCT event_id, time_received FROM event_log),
"""
    + VALID_EVENTS.replace("FROM event_log", "FROM distinct_rows")
    + f""", {SESSIONS_FROM_VALID}
SELECT event_id, {_tz("ws")} AS window_start, {_tz("we")} AS window_end, n FROM sessions
"""
)

WINDOW_REPORT = f"""
SELECT 'tumbling' AS kind, * FROM ({TUMBLING_COUNTS})
UNION ALL SELECT 'sliding' AS kind, * FROM ({SLIDING_COUNTS})
UNION ALL SELECT 'session' AS kind, * FROM ({SESSION_COUNTS})
"""

EVENT_LOG_TYPED_LOAD = f"""
WITH {VALID_EVENTS.replace("SELECT event_id,", "SELECT event_id, time_received,", 1)}
SELECT event_id, time_received, {_tz("t")} AS event_time FROM ev
"""

EVENT_LOG_NORMALIZE = f"""
WITH {VALID_EVENTS}
SELECT event_id, {_tz("t")} AS event_time, CAST(t AS DATE) AS event_date FROM valid
"""

EVENT_LOG_QUALITY = f"""
WITH {VALID_EVENTS.replace("SELECT event_id,", "SELECT event_id, time_received,", 1)}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE time_received IS NULL) AS null_times,
       count(*) FILTER (WHERE time_received IS NOT NULL AND t IS NULL) AS bad_times,
       count(*) FILTER (WHERE t IS NOT NULL) AS valid_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_id, time_received FROM event_log)) AS repeated_rows,
       (SELECT count(DISTINCT event_id) FROM event_log) AS distinct_keys
FROM ev
"""

KEY_SESSION_STATS = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID}
SELECT event_id, sum(n) AS n_events, count(*) AS n_sessions, max(n) AS max_session_events,
       avg((epoch_us(we) - epoch_us(ws)) / 1000000.0) AS mean_session_seconds,
       {_tz("min(ws)")} AS first_event, {_tz("max(we) - INTERVAL 300 SECOND")} AS last_event
FROM sessions GROUP BY event_id
"""

DAILY_SESSION_SUMMARY = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID}
SELECT CAST(ws AS DATE) AS day, count(*) AS sessions, sum(n) AS events, max(n) AS max_events,
       avg((epoch_us(we) - epoch_us(ws)) / 1000000.0) AS mean_seconds
FROM sessions GROUP BY 1
"""

SESSION_PAGES = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID},
ranked AS (
  SELECT row_number() OVER (ORDER BY n DESC, ws ASC, event_id ASC NULLS FIRST) AS position, *
  FROM sessions
)
SELECT position, event_id, {_tz("ws")} AS window_start, {_tz("we")} AS window_end, n
FROM ranked WHERE position BETWEEN 21 AND 30
"""

GAP_PROFILE = f"""
WITH {VALID_EVENTS},
gaps AS (
  SELECT (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY event_id ORDER BY t))) / 1000000.0 AS g FROM valid
),
labelled AS (
  SELECT CASE WHEN g = 0 THEN 'zero' WHEN g <= 60 THEN 'to_60' WHEN g <= 300 THEN 'to_300'
              WHEN g <= 600 THEN 'to_600' WHEN g <= 3600 THEN 'to_3600' ELSE 'over_3600' END AS bucket
  FROM gaps WHERE g IS NOT NULL
)
SELECT b.bucket, count(l.bucket) AS n
FROM (VALUES ('zero'), ('to_60'), ('to_300'), ('to_600'), ('to_3600'), ('over_3600')) b(bucket)
LEFT JOIN labelled l ON l.bucket = b.bucket
GROUP BY b.bucket
"""

SESSION_GAPS_BY_KEY = f"""
WITH {VALID_EVENTS},
gaps AS (
  SELECT event_id,
         (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY event_id ORDER BY t))) / 1000000.0 AS g
  FROM valid
)
SELECT event_id, max(g) FILTER (g <= 300) AS max_inside_seconds, min(g) FILTER (g > 300) AS min_split_seconds
FROM gaps GROUP BY event_id
"""

HOURLY_ACTIVE_KEYS = f"""
WITH {VALID_EVENTS}
SELECT {_tz("date_trunc('hour', t)")} AS window_start, {_tz("date_trunc('hour', t) + INTERVAL 1 HOUR")} AS window_end,
       count(DISTINCT event_id) AS active_keys, count(*) AS n
FROM valid GROUP BY date_trunc('hour', t)
"""

APPROX_SESSION_DURATION_QUANTILES_EXACT = f"""
WITH {VALID_EVENTS}, {SESSIONS_FROM_VALID}
SELECT count(*) AS sessions,
       quantile_disc((epoch_us(we) - epoch_us(ws)) / 1000000.0, 0.5) AS p50,
       quantile_disc((epoch_us(we) - epoch_us(ws)) / 1000000.0, 0.9) AS p90,
       quantile_disc((epoch_us(we) - epoch_us(ws)) / 1000000.0, 0.99) AS p99
FROM sessions
"""

TOP_KEYS_DAILY = f"""
WITH {VALID_EVENTS},
counts AS (
  SELECT CAST(t AS DATE) AS day, event_id, count(*) AS n FROM valid
  WHERE event_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, event_id ASC) AS INTEGER) AS rank,
         event_id, n
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

KEY_SKEW_REPORT = f"""
WITH {VALID_EVENTS},
counts AS (SELECT event_id, count(*) AS n FROM valid GROUP BY event_id)
SELECT event_id, n, n / (SELECT count(*) FROM valid) AS share
FROM counts WHERE n >= 0.01 * (SELECT count(*) FROM valid)
"""

PARAMETERIZED_WINDOW_COUNTS = f"""
WITH {VALID_EVENTS}
SELECT {_tz("b")} AS window_start, {_tz("b + INTERVAL 10 MINUTE")} AS window_end, count(*) AS n
FROM (SELECT time_bucket(INTERVAL 10 MINUTE, t, TIMESTAMP '1970-01-01') AS b FROM valid
      WHERE event_id = 'u9000000001'
        AND t >= TIMESTAMP '2025-03-05 00:00:00' AND t < TIMESTAMP '2025-03-06 00:00:00')
GROUP BY b
"""
