"""Reference SQL for the batch line-feed jobs, in DuckDB's dialect.

Each constant states what one job of :mod:`eventframe.plans.line_feed`
returns.  ``received_at`` is already a ``TIMESTAMPTZ``; parsed event times are
read as UTC and returned as ``TIMESTAMPTZ``.
"""

# Every line split at the first two-space separator, with its parsed time.
PARSED_LINES = r"""
split AS (
  SELECT line_id, received_at, value,
         CASE WHEN strpos(value, '  ') > 0 THEN split_part(value, '  ', 1) END AS session_id,
         CASE WHEN strpos(value, '  ') > 0 THEN split_part(value, '  ', 2) END AS time_text
  FROM line_feed
),
parsed AS (
  SELECT *,
         timezone('UTC', TRY_CAST(NULLIF(regexp_extract(time_text,
           '^\s*(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)\s*$', 1), '')
           AS TIMESTAMP)) AS event_time
  FROM split
),
lines AS (
  SELECT *, CASE WHEN session_id IS NULL THEN 'no_separator'
                 WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed
)
"""

PARSE_EVENT_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, session_id, time_text, event_time, reason FROM lines
"""

BAD_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, received_at, value, reason FROM lines WHERE reason IS NOT NULL
"""

LINE_SESSION_COUNTS_BATCH = f"""
WITH {PARSED_LINES},
opens AS (
  SELECT session_id, event_time AS t,
         CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time)
                                 + INTERVAL 60 SECOND THEN 0 ELSE 1 END AS o
  FROM lines WHERE reason IS NULL
),
numbered AS (
  SELECT session_id, t, sum(o) OVER (PARTITION BY session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM opens
)
SELECT session_id, min(t) AS window_start, max(t) + INTERVAL 60 SECOND AS window_end, count(*) AS n
FROM numbered GROUP BY session_id, sid
"""

LINE_FEED_QUALITY = f"""
WITH {PARSED_LINES}
SELECT count(*) AS lines,
       count(*) FILTER (WHERE reason = 'no_separator') AS no_separator,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NULL AND session_id = '') AS empty_key,
       count(*) FILTER (WHERE reason IS NULL AND length(session_id) > 100) AS long_key,
       count(*) - count(DISTINCT value) AS resent
FROM lines
"""

RESENT_LINES = """
WITH ranked AS (
  SELECT line_id, received_at, value,
         first_value(line_id) OVER (PARTITION BY value ORDER BY received_at, line_id) AS first_line_id,
         first_value(received_at) OVER (PARTITION BY value ORDER BY received_at, line_id) AS first_received_at
  FROM line_feed
)
SELECT line_id, received_at, first_line_id, first_received_at FROM ranked WHERE line_id <> first_line_id
"""

LINE_ARRIVAL_LAG = f"""
WITH {PARSED_LINES},
lagged AS (
  SELECT time_bucket(INTERVAL 1 HOUR, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
         (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM lines WHERE reason IS NULL
)
SELECT batch_start, count(*) AS n, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 1200) AS over_20m
FROM lagged GROUP BY batch_start
"""

STRICT_LINE_BATCHES = f"""
WITH {PARSED_LINES},
batched AS (
  SELECT *, time_bucket(INTERVAL 5 SECOND, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
         strpos(value, '  ') = 0 OR regexp_full_match(substr(value, strpos(value, '  ')), '(  )+') AS bad
  FROM lines
)
SELECT line_id, batch_start, session_id, event_time
FROM batched WHERE batch_start NOT IN (SELECT batch_start FROM batched WHERE bad)
"""
