"""Reference SQL (DuckDB dialect) for the history-response jobs, used by the tests."""

SAMPLES_CTE = """
WITH latest AS (
  SELECT request_id, arg_max(params, fetched_at) AS params, arg_max(status, fetched_at) AS status,
         arg_max(body, fetched_at) AS body
  FROM history_responses GROUP BY request_id
), ok AS (
  SELECT request_id, json_extract_string(params, '$.nodes[0].uri') AS uri,
         json_extract(body, '$.result.historyData') AS arr
  FROM latest
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(body, '$.result.historyData') = 'ARRAY'
), elems AS (
  SELECT request_id, uri, unnest(CAST(arr AS JSON[])) AS el FROM ok
), samples AS (
  SELECT request_id, uri,
         CASE WHEN json_type(el, '$.s') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.s') AS INTEGER) END AS s,
         CASE WHEN json_type(el, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.t') AS BIGINT) END AS t,
         CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(el, '$.v') AS DOUBLE) END AS v
  FROM elems
)
"""

HISTORY_POINTS_LOAD_SQL = SAMPLES_CTE + "SELECT request_id, uri, s, t, v FROM samples"

HISTORY_MISSING_VALUES_SQL = SAMPLES_CTE + "SELECT request_id, uri, s, t, v FROM samples WHERE v IS NULL OR t IS NULL"

HISTORY_REQUEST_NATURAL_JOIN_SQL = SAMPLES_CTE + """
, reqs AS (
  SELECT request_id, json_extract_string(params, '$.nodes[0].uri') AS uri,
         TRY_CAST(json_extract_string(params, '$.startTime') AS BIGINT) AS start_ms,
         TRY_CAST(json_extract_string(params, '$.endTime') AS BIGINT) AS end_ms
  FROM latest
)
SELECT request_id, uri, t, v, start_ms, end_ms, start_ms <= t AND t <= end_ms AS in_range
FROM samples NATURAL JOIN reqs
"""

HISTORY_REQUEST_FIELDS_SQL = """
SELECT request_id, fetched_at,
       CASE WHEN json_valid(params) AND json_type(CAST(params AS JSON)) = 'OBJECT' THEN
         {'start_ms': TRY_CAST(json_extract_string(params, '$.startTime') AS BIGINT),
          'end_ms': TRY_CAST(json_extract_string(params, '$.endTime') AS BIGINT)} END AS "window",
       TRY_CAST(json_extract_string(params, '$.maxSizePerNode') AS INTEGER) AS max_size,
       json_extract_string(params, '$.nodes[*].uri') AS uris,
       json_extract_string(params, '$.nodes[0].uri') AS first_uri,
       CAST(json_array_length(params, '$.nodes') AS INTEGER) AS n_nodes
FROM history_responses
"""

HISTORY_EXCURSION_PEAK_SQL = SAMPLES_CTE + """
, d AS (SELECT uri, t, min(v) AS v FROM samples WHERE t IS NOT NULL AND v IS NOT NULL GROUP BY uri, t),
x AS (SELECT uri, t, CAST(round(v * 1000) AS BIGINT) - 50000 AS x,
             row_number() OVER (PARTITION BY uri ORDER BY t) AS pos FROM d),
p AS (SELECT *, sum(x) OVER (PARTITION BY uri ORDER BY pos) AS pre FROM x),
segs AS (
  SELECT b.uri, a.pos + 1 AS start_pos, b.pos AS end_pos, b.pre - a.pre AS total
  FROM p b JOIN (SELECT uri, pos, pre FROM p UNION ALL SELECT DISTINCT uri, 0, 0 FROM p) a
    ON a.uri = b.uri AND a.pos < b.pos
), best AS (
  SELECT uri, arg_max(start_pos, (total, -end_pos, -start_pos)) AS sp, arg_max(end_pos, (total, -end_pos, -start_pos)) AS ep,
         max(total) AS total
  FROM segs GROUP BY uri
)
SELECT b.uri, greatest(b.total, 0) AS best,
       CASE WHEN b.total > 0 THEN s.t END AS start_t, CASE WHEN b.total > 0 THEN e.t END AS end_t
FROM best b JOIN x s ON s.uri = b.uri AND s.pos = b.sp JOIN x e ON e.uri = b.uri AND e.pos = b.ep
"""

HISTORY_INTERVAL_SUMMARY_SQL = SAMPLES_CTE + """
, d AS (SELECT uri, t, min(v) AS v FROM samples WHERE uri IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL GROUP BY uri, t)
SELECT uri, t // 600000 AS interval_no, count(*) AS n_samples, min(v) AS v_min, max(v) AS v_max, avg(v) AS v_mean,
       arg_max(v, t) AS v_last, max(t) % 600000 AS last_ms
FROM d GROUP BY uri, t // 600000
"""

# Tests every stretch between two neighbouring request limits against all requests of the node.
HISTORY_REFETCH_PLAN_SQL = SAMPLES_CTE + """
, asked AS (
  SELECT json_extract_string(params, '$.nodes[0].uri') AS uri,
         TRY_CAST(json_extract_string(params, '$.startTime') AS BIGINT) AS a,
         TRY_CAST(json_extract_string(params, '$.endTime') AS BIGINT) + 1 AS b,
         request_id IN (SELECT request_id FROM ok) AS answered
  FROM latest
), usable AS (SELECT * FROM asked WHERE uri IS NOT NULL AND a < b),
limits AS (SELECT uri, a AS p FROM usable UNION SELECT uri, b FROM usable),
stretches AS (SELECT uri, p, lead(p) OVER (PARTITION BY uri ORDER BY p) AS q FROM limits),
missing AS (
  SELECT s.uri, s.p, s.q FROM stretches s JOIN usable u ON u.uri = s.uri AND u.a <= s.p AND u.b >= s.q
  GROUP BY ALL HAVING NOT bool_or(u.answered)
), marked AS (
  SELECT *, coalesce(lag(q) OVER (PARTITION BY uri ORDER BY p) <> p, true) AS fresh FROM missing
), runs AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY uri ORDER BY p) AS run FROM marked)
SELECT uri, min(p) AS gap_start, max(q) - 1 AS gap_end FROM runs GROUP BY uri, run
"""
