"""Reference SQL for the jobs of :mod:`eventframe.plans.session_table`, in DuckDB's dialect."""

from eventframe.plans.line_feed_sql import PARSED_LINES

# All sessions as of the end of every day, each compared with the day before.
SESSION_DAILY_CORRECTIONS = f"""
WITH {PARSED_LINES},
days AS (SELECT DISTINCT timezone('UTC', received_at)::DATE AS day FROM line_feed),
opens AS (
  SELECT day, session_id, event_time AS t,
         CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY day, session_id ORDER BY event_time)
                                 + INTERVAL 60 SECOND THEN 0 ELSE 1 END AS o
  FROM lines JOIN days ON timezone('UTC', received_at)::DATE <= day WHERE reason IS NULL
),
numbered AS (
  SELECT *, sum(o) OVER (PARTITION BY day, session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM opens
),
sessions AS (
  SELECT dense_rank() OVER (ORDER BY day) AS d, day, session_id, min(t) AS window_start, max(t) + INTERVAL 60 SECOND AS window_end, count(*) AS n
  FROM numbered GROUP BY day, session_id, sid
)
SELECT day AS published_on, 'add' AS action, session_id, window_start, window_end, n
FROM sessions s ANTI JOIN sessions b
  ON b.d = s.d - 1 AND b.session_id = s.session_id AND b.window_start = s.window_start AND b.window_end = s.window_end AND b.n = s.n
UNION ALL
SELECT next.day, 'withdraw', session_id, window_start, window_end, n
FROM sessions b JOIN (SELECT DISTINCT d, day FROM sessions) next ON next.d = b.d + 1
WHERE NOT EXISTS (
  SELECT 1 FROM sessions s
  WHERE s.d = b.d + 1 AND b.session_id = s.session_id AND b.window_start = s.window_start AND b.window_end = s.window_end AND b.n = s.n
)
"""
