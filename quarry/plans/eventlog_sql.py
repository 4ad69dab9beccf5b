"""Reference SQL (DuckDB dialect) for the event-log reports, used by the tests."""

EVENTS_CTE = """
WITH lines AS (
  SELECT log_path, min(line_no) AS line_no, value FROM event_log_lines GROUP BY log_path, value
), objs AS (
  SELECT log_path, line_no, CAST(value AS JSON) AS j FROM lines
  WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
), e AS (
  SELECT log_path, line_no,
         json_extract_string(j, '$.Event') AS event,
         json_extract_string(j, '$."App ID"') AS app_id,
         json_extract_string(j, '$."App Attempt ID"') AS attempt_id,
         json_extract_string(j, '$."App Name"') AS app_name,
         json_extract_string(j, '$.User') AS "user",
         TRY_CAST(json_extract_string(j, '$.Timestamp') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(j, '$."Job ID"') AS BIGINT) AS job_id,
         TRY_CAST(json_extract_string(j, '$."Submission Time"') AS BIGINT) AS sub,
         TRY_CAST(json_extract_string(j, '$."Completion Time"') AS BIGINT) AS comp,
         CAST(json_array_length(j, '$."Stage IDs"') AS INTEGER) AS n_stages,
         json_extract_string(j, '$."Job Result".Result') AS result,
         json_extract_string(j, '$."Job Result".Exception.Message') AS message
  FROM objs WHERE json_extract_string(j, '$.Event') IS NOT NULL
), starts AS (
  SELECT log_path, arg_min_null(app_id, line_no) AS app_id, arg_min_null(attempt_id, line_no) AS attempt_id,
         arg_min_null(app_name, line_no) AS app_name, arg_min_null("user", line_no) AS "user",
         arg_min_null(ts, line_no) AS ts
  FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path
), ends AS (
  SELECT log_path, arg_min_null(ts, line_no) AS ts FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY log_path
), job_counts AS (
  SELECT log_path, count(DISTINCT job_id) AS n FROM e WHERE event = 'SparkListenerJobStart' GROUP BY log_path
), runs AS (
  SELECT s.log_path, s.app_id, s.attempt_id, s.app_name, s."user", epoch_ms(s.ts) AS start_time,
         epoch_ms(en.ts) AS end_time, coalesce(jc.n, 0) AS n_jobs
  FROM starts s LEFT JOIN ends en USING (log_path) LEFT JOIN job_counts jc USING (log_path)
), js AS (
  SELECT log_path, job_id, arg_min_null(sub, line_no) AS sub, arg_min_null(n_stages, line_no) AS n_stages
  FROM e WHERE event = 'SparkListenerJobStart' GROUP BY log_path, job_id
), je AS (
  SELECT log_path, job_id, arg_min_null(comp, line_no) AS comp, arg_min_null(result, line_no) AS result,
         arg_min_null(message, line_no) AS message
  FROM e WHERE event = 'SparkListenerJobEnd' GROUP BY log_path, job_id
), jobs AS (
  SELECT js.log_path, js.job_id, r.app_id, epoch_ms(js.sub) AS submitted, epoch_ms(je.comp) AS completed,
         je.result, je.message, js.n_stages
  FROM js LEFT JOIN je ON js.log_path = je.log_path AND js.job_id = je.job_id
  LEFT JOIN runs r ON js.log_path = r.log_path
)
"""

APPLICATION_RUNS_SQL = EVENTS_CTE + "SELECT * FROM runs"

JOB_OUTCOMES_SQL = EVENTS_CTE + "SELECT * FROM jobs"

APP_FAILURE_SUMMARY_SQL = EVENTS_CTE + """
, per_run AS (
  SELECT r.log_path, r.app_name, r.end_time, count(j.log_path) AS jobs,
         count(*) FILTER (WHERE j.result = 'JobFailed') AS failed,
         count(j.log_path) FILTER (WHERE j.result IS NULL) AS open
  FROM runs r LEFT JOIN jobs j USING (log_path) GROUP BY 1, 2, 3
)
SELECT app_name, count(*) AS n_runs, count(*) FILTER (WHERE end_time IS NULL) AS n_unfinished,
       sum(jobs) AS n_jobs, sum(failed) AS n_failed, sum(open) AS n_open,
       CASE WHEN sum(jobs) > 0 THEN sum(failed) / sum(jobs) END AS fail_rate
FROM per_run GROUP BY app_name
"""

# Cuts time at every job start, job end and full hour, and counts the jobs over each piece.
JOB_LOAD_HOURLY_SQL = EVENTS_CTE + """
, t AS (SELECT epoch_ms(submitted) AS a, epoch_ms(completed) AS b FROM jobs WHERE submitted < completed),
hours AS (SELECT DISTINCT unnest(range(a // 3600000, b // 3600000 + 1)) * 3600000 AS p FROM t),
points AS (SELECT a AS p FROM t UNION SELECT b FROM t UNION SELECT p FROM hours UNION SELECT p + 3600000 FROM hours),
pieces AS (SELECT p, lead(p) OVER (ORDER BY p) AS q FROM points),
loads AS (SELECT p, q, count(*) AS n FROM pieces JOIN t ON a <= p AND b >= q GROUP BY p, q)
SELECT epoch_ms(p // 3600000 * 3600000) AS hour, max(n) AS peak_jobs, CAST(sum(q - p) AS BIGINT) AS busy_ms,
       CAST(sum((q - p) * n) AS BIGINT) AS job_ms
FROM loads GROUP BY 1
"""

RUN_STATES_SQL = EVENTS_CTE + """
SELECT r.log_path, r.app_id, r.app_name, r.log_path IN (SELECT log_path FROM ends) AS ended, count(j.log_path) AS n_jobs,
       count(*) FILTER (WHERE j.result = 'JobFailed') AS n_failed,
       count(j.log_path) FILTER (WHERE j.result IS NULL) AS n_open,
       first(j.message ORDER BY j.job_id DESC) FILTER (WHERE j.result = 'JobFailed') AS last_failure
FROM runs r LEFT JOIN jobs j USING (log_path) GROUP BY ALL
"""
