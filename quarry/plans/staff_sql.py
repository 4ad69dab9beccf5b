r"""Reference SQL (DuckDB dialect) for the staff and model jobs, used by the tests.

``STAFF_CTE`` parses ``staff_lines`` the way ``quarry.sources.records`` does:
split on commas, trim characters up to U+0020, skip blank lines, accept lines
of five fields whose numeric fields are integers.
"""

from quarry.plans.bills_sql import BILLS_CTE

STAFF_CTE = r"""
WITH staff_split AS (
  SELECT src_file, line_no, value,
         list_transform(string_split(value, ','), lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM staff_lines
  WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), staff AS (
  SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name,
         CASE WHEN CAST(f[3] AS INTEGER) = 1 THEN 'Male' ELSE 'Female' END AS gender,
         CAST(f[4] AS BIGINT) AS salary, CAST(f[5] AS BIGINT) AS expenses
  FROM staff_split
  WHERE len(f) = 5
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
"""

STAFF_RECORDS_LOAD_SQL = STAFF_CTE + "SELECT id, name, gender, salary, expenses FROM staff"

STAFF_SCAN_USER_SCHEMA_SQL = STAFF_CTE + """
SELECT CAST(f[1] AS BIGINT) AS staff_no, f[2] AS full_name, CAST(f[3] AS INTEGER) AS code,
       CAST(f[4] AS BIGINT) AS pay, CAST(f[5] AS BIGINT) AS cost
FROM staff_split
WHERE len(f) = 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

STAFF_SCAN_PRUNED_SQL = STAFF_CTE + "SELECT expenses, id FROM staff"

STAFF_SCAN_FILTERED_SQL = STAFF_CTE + "SELECT id, name FROM staff WHERE gender = 'Male' AND salary = 40000"

STAFF_EXPORT_ROUND_TRIP_SQL = STAFF_RECORDS_LOAD_SQL

STAFF_ABOVE_AVERAGE_PAY_SQL = STAFF_CTE + """
SELECT id, name, salary, (SELECT avg(salary) FROM staff) AS avg_salary
FROM staff WHERE salary > (SELECT avg(salary) FROM staff)
"""

STAFF_SAVE_MODES_SQL = STAFF_CTE + """
SELECT mode, CASE mode WHEN 'append' THEN 2 * n ELSE n END AS rows_after, mode = 'error' AS failed
FROM (VALUES ('overwrite'), ('append'), ('ignore'), ('error')) m(mode), (SELECT count(*) AS n FROM staff)
"""

_BILLS_AND_STAFF = BILLS_CTE + "," + STAFF_CTE.replace("WITH ", "", 1)

BILL_OPERATOR_JOIN_SQL = _BILLS_AND_STAFF + """
, ops AS (
  SELECT *, CASE WHEN regexp_full_match(operator, '[+-]?[0-9]+') THEN TRY_CAST(operator AS BIGINT) END AS op_id FROM bills
)
SELECT o.topic, o."partition", o."offset", o.operator, s.name, s.gender
FROM ops o JOIN staff s ON o.op_id = s.id
"""

STAFF_WITH_BILLS_SQL = _BILLS_AND_STAFF + """
SELECT id, name, gender, salary, expenses FROM staff s
WHERE EXISTS (SELECT 1 FROM bills b WHERE regexp_full_match(b.operator, '[+-]?[0-9]+')
              AND TRY_CAST(b.operator AS BIGINT) = s.id)
"""

BILLS_WITHOUT_STAFF_SQL = _BILLS_AND_STAFF + """
SELECT topic, "partition", "offset", operator FROM bills b
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE regexp_full_match(b.operator, '[+-]?[0-9]+')
                  AND TRY_CAST(b.operator AS BIGINT) = s.id)
"""

STAFF_BILL_COVERAGE_SQL = _BILLS_AND_STAFF + """
, ops AS (
  SELECT TRY_CAST(operator AS BIGINT) AS op_id, count(*) AS n FROM bills
  WHERE regexp_full_match(operator, '[+-]?[0-9]+') AND TRY_CAST(operator AS BIGINT) IS NOT NULL GROUP BY 1
), ids AS (SELECT DISTINCT CAST(id AS BIGINT) AS staff_id FROM staff)
SELECT i.staff_id, o.op_id AS operator_id, coalesce(o.n, 0) AS n_bills
FROM ids i FULL OUTER JOIN ops o ON i.staff_id = o.op_id
"""

MODEL_NAMES_UNION_SQL = STAFF_CTE + """
, stacked AS (
  SELECT name, 'model' AS src FROM model_rows WHERE name IS NOT NULL
  UNION ALL SELECT name, 'staff' FROM staff
)
SELECT name,
       CASE WHEN bool_or(src = 'model') AND bool_or(src = 'staff') THEN 'both'
            WHEN bool_or(src = 'model') THEN 'model' ELSE 'staff' END AS source,
       count(*) AS n_rows
FROM stacked GROUP BY name
"""

MODEL_TABLE_READ_SQL = "SELECT id, name, creatTime, modifyTime FROM model_rows"

MODEL_TAIL_BATCHES_SQL = """
WITH b AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no FROM model_rows)
SELECT batch_no, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows FROM b GROUP BY batch_no
"""

ID_SLICES_SQL = """
SELECT CAST(floor(id / 10000) AS BIGINT) AS slice_no, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows
FROM model_rows GROUP BY 1
"""

MODEL_TAIL_NAMES_SQL = """
SELECT creatTime,
       '[' || coalesce(string_agg(name, ', ' ORDER BY id) FILTER (WHERE name IS NOT NULL), '') || ']' AS names
FROM model_rows GROUP BY creatTime
"""

MODEL_CHANGELOG_SINK_SQL = """
WITH b AS (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no FROM model_rows),
touched AS (SELECT DISTINCT batch_no, creatTime FROM b)
SELECT t.batch_no, t.creatTime,
       '[' || coalesce(string_agg(r.name, ', ' ORDER BY r.id) FILTER (WHERE r.name IS NOT NULL), '') || ']' AS names
FROM touched t JOIN b r ON r.creatTime = t.creatTime AND r.batch_no <= t.batch_no
GROUP BY t.batch_no, t.creatTime
"""

MODEL_LATEST_BY_NAME_SQL = """
SELECT name, arg_max_null(id, (coalesce(modifyTime, creatTime), id)) AS id,
       arg_max_null(creatTime, (coalesce(modifyTime, creatTime), id)) AS creatTime,
       arg_max_null(modifyTime, (coalesce(modifyTime, creatTime), id)) AS modifyTime
FROM model_rows WHERE name IS NOT NULL GROUP BY name
"""

MASKED_ACCOUNTS_SQL = BILLS_CTE + """
SELECT account,
       CASE WHEN length(account) <= 6 THEN account
            ELSE left(account, 2) || repeat('*', length(account) - 6) || right(account, 4) END AS masked,
       sum(TRY_CAST(amount AS DOUBLE) * TRY_CAST(amount AS DOUBLE)) AS sq_sum
FROM bills GROUP BY account
"""
