"""Reference SQL for the staff jobs, in DuckDB's dialect.

Parameters appear as the literal values the registered jobs use.  "Today" is
the current date in UTC.
"""

UTC_TODAY = "CAST(timezone('UTC', current_timestamp) AS DATE)"

STAFF_TABLE_ROUNDTRIP = "SELECT staff_id, name, salary, bonus, hired_on FROM staff"

PAGINATE = "SELECT staff_id, name FROM staff ORDER BY staff_id LIMIT 1 OFFSET 1"

PARAMETERIZED_PAGE = """
SELECT position, staff_id, name, salary FROM (
  SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, staff_id ASC) AS position, staff_id, name, salary
  FROM staff)
WHERE position BETWEEN 51 AND 75
"""

PARAMETERIZED_FILTER = "SELECT staff_id, name, salary, bonus, hired_on FROM staff WHERE staff_id < 30000001003000"

LATERAL_ALIAS = """
WITH top_name AS (
  SELECT name FROM staff WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1
)
SELECT staff_id, salary * 2 AS new_salary, salary * 2 + bonus AS total
FROM staff WHERE name = (SELECT name FROM top_name)
"""

PAY_TOTALS = "SELECT staff_id, name, salary * 2 AS new_salary, salary * 2 + bonus AS total FROM staff"

DEFAULT_KEYWORD = f"SELECT staff_id, coalesce(hired_on, {UTC_TODAY}) AS hired_on FROM staff"

DEFAULT_OMITTED = f"SELECT staff_id, name, {UTC_TODAY} AS hired_on, CAST(NULL AS VARCHAR) AS note FROM staff"

DEFAULT_EVOLUTION = f"""
SELECT staff_id, name, {UTC_TODAY} AS loaded_on FROM staff
UNION ALL
SELECT DISTINCT staff_id, CAST(NULL AS VARCHAR), DATE '2000-01-01' FROM staff_changes
WHERE lower(trim(op)) = 'insert' AND staff_id NOT IN (SELECT staff_id FROM staff)
"""

DEFAULT_FORMATS = f"""
SELECT f.format, staff_id, name, coalesce(hired_on, {UTC_TODAY}) AS hired_on
FROM staff, (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format)
"""

# Valid changes, repeats collapsed, op normalized.
VALID_CHANGES = """
valid AS (
  SELECT DISTINCT change_id, staff_id, lower(trim(op)) AS op, salary, bonus, hired_on, hired_on_default, changed_at
  FROM staff_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) = 1
)
"""

STAFF_CHANGES_LATEST = f"""
WITH {VALID_CHANGES}
SELECT staff_id, change_id, op, salary, bonus, hired_on, hired_on_default, changed_at FROM latest
"""

STAFF_CHANGES_REJECTS = """
SELECT DISTINCT change_id, staff_id, op, changed_at FROM staff_changes
WHERE op IS NULL OR lower(trim(op)) NOT IN ('insert', 'update', 'delete')
"""

STAFF_APPLY_CHANGES = f"""
WITH {VALID_CHANGES}
SELECT coalesce(s.staff_id, c.staff_id) AS staff_id,
       s.name,
       CASE WHEN c.staff_id IS NULL THEN s.salary ELSE c.salary END AS salary,
       CASE WHEN c.staff_id IS NULL THEN s.bonus ELSE c.bonus END AS bonus,
       CASE WHEN c.staff_id IS NULL THEN s.hired_on
            WHEN coalesce(c.hired_on_default, false) THEN {UTC_TODAY}
            ELSE c.hired_on END AS hired_on
FROM staff s FULL OUTER JOIN latest c ON s.staff_id = c.staff_id
WHERE c.staff_id IS NULL OR c.op <> 'delete'
"""
