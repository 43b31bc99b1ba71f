"""Reference SQL for the device wall-clock jobs, in DuckDB's dialect.

DuckDB's ``TIMESTAMP`` is zone-free, like Spark's ``TIMESTAMP_NTZ``.
"""

LOCAL_TIME_SESSIONS = """
WITH opens AS (
  SELECT event_key, local_time AS t,
         CASE WHEN local_time <= lag(local_time) OVER (PARTITION BY event_key ORDER BY local_time)
                                 + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS o
  FROM local_times WHERE local_time IS NOT NULL
),
numbered AS (
  SELECT event_key, t, sum(o) OVER (PARTITION BY event_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM opens
)
SELECT event_key, min(t) AS window_start, max(t) + INTERVAL 30 MINUTE AS window_end, count(*) AS n
FROM numbered GROUP BY event_key, sid
"""

LOCAL_HOUR_COUNTS = """
SELECT event_key, date_trunc('hour', local_time) AS window_start,
       date_trunc('hour', local_time) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM local_times WHERE local_time IS NOT NULL
GROUP BY event_key, date_trunc('hour', local_time)
"""

NTZ_ROUNDTRIP = """
SELECT z.read_zone, entry_id, local_time
FROM local_times, (VALUES ('UTC'), ('America/New_York'), ('Asia/Kolkata')) z(read_zone)
"""
