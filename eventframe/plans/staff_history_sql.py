"""Reference SQL for the jobs of :mod:`eventframe.plans.staff_history`, in DuckDB's dialect."""

# Changes that count, each with the time of the id's next one.
COUNTING_CHANGES = """
counting AS (
  SELECT DISTINCT staff_id, changed_at, change_id, lower(trim(op)) AS op, salary, bonus, hired_on, hired_on_default
  FROM staff_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
  QUALIFY change_id = max(change_id) OVER (PARTITION BY staff_id, changed_at)
),
chained AS (SELECT *, lead(changed_at) OVER (PARTITION BY staff_id ORDER BY changed_at) AS next_at FROM counting)
"""

STAFF_HISTORY = f"""
WITH {COUNTING_CHANGES}
SELECT s.staff_id, NULL::TIMESTAMPTZ AS valid_from, (SELECT min(changed_at) FROM counting c WHERE c.staff_id = s.staff_id) AS valid_to,
       name, salary, bonus, hired_on
FROM staff s
UNION ALL
SELECT c.staff_id, changed_at, next_at, name, c.salary, c.bonus,
       CASE WHEN hired_on_default THEN timezone('UTC', changed_at)::DATE ELSE c.hired_on END
FROM chained c LEFT JOIN staff s ON s.staff_id = c.staff_id WHERE op <> 'delete'
"""

# Every version in force at the end of every day, and at the end of the day before.
PAYROLL_BY_DAY = f"""
WITH {COUNTING_CHANGES},
versions AS (
  SELECT staff_id, NULL::DATE AS a, (SELECT min(changed_at) FROM counting c WHERE c.staff_id = s.staff_id) AS next_at, salary, bonus FROM staff s
  UNION ALL
  SELECT staff_id, timezone('UTC', changed_at)::DATE, next_at, salary, bonus FROM chained WHERE op <> 'delete'
),
spans AS (SELECT *, timezone('UTC', next_at)::DATE AS b FROM versions),
days AS (
  SELECT unnest(generate_series(min(timezone('UTC', changed_at)::DATE), max(timezone('UTC', changed_at)::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM counting
),
held AS (SELECT day, staff_id, salary, bonus FROM days JOIN spans ON (a IS NULL OR a <= day) AND (b IS NULL OR b > day)),
held_before AS (SELECT day, staff_id FROM days JOIN spans ON (a IS NULL OR a < day) AND (b IS NULL OR b >= day))
SELECT day, count(h.staff_id) AS headcount, coalesce(sum(salary), 0)::BIGINT AS salary_total, coalesce(sum(bonus), 0)::BIGINT AS bonus_total,
       count(*) FILTER (WHERE p.staff_id IS NULL) AS joined, count(*) FILTER (WHERE h.staff_id IS NULL) AS departed
FROM held h FULL JOIN held_before p USING (day, staff_id) GROUP BY day
"""
