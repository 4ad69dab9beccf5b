"""Reference SQL (DuckDB dialect) for the site jobs, used by the tests: brute-force pairings."""

_VALID_PROBES = "SELECT * FROM probe_points WHERE isfinite(x1) AND isfinite(y1)"
_VALID_REFS = "SELECT * FROM ref_points WHERE isfinite(x2) AND isfinite(y2)"

KNN_JOIN_SQL = f"""
WITH p AS ({_VALID_PROBES}), r AS ({_VALID_REFS}),
pairs AS (
  SELECT p.id1, p.x1, p.y1, r.id2, r.x2, r.y2, (r.x2 - p.x1) * (r.x2 - p.x1) + (r.y2 - p.y1) * (r.y2 - p.y1) AS dist2
  FROM p CROSS JOIN r
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id1 ORDER BY dist2, id2) AS INTEGER) AS rank FROM pairs
)
SELECT * FROM ranked WHERE rank <= 5
"""

KNN_JOIN_OUTLETS_SQL = f"""
WITH p AS ({_VALID_PROBES}), r AS (SELECT * FROM outlet_points WHERE isfinite(x3) AND isfinite(y3)),
pairs AS (
  SELECT p.id1, p.x1, p.y1, r.id3, r.x3, r.y3, (p.x1 - r.x3) * (p.x1 - r.x3) + (p.y1 - r.y3) * (p.y1 - r.y3) AS dist2
  FROM p CROSS JOIN r
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id1 ORDER BY dist2, id3) AS INTEGER) AS rank FROM pairs
)
SELECT * FROM ranked WHERE rank <= 5
"""

BOX_RANGE_JOIN_SQL = f"""
WITH p AS ({_VALID_PROBES})
SELECT b.box_id, p.id1, p.x1, p.y1 FROM search_boxes b JOIN p
  ON p.x1 BETWEEN b.x_lo AND b.x_hi AND p.y1 BETWEEN b.y_lo AND b.y_hi
WHERE isfinite(b.x_lo) AND isfinite(b.x_hi) AND isfinite(b.y_lo) AND isfinite(b.y_hi)
"""

BRANCH_CATCHMENT_SQL = f"""
WITH p AS ({_VALID_PROBES}), r AS ({_VALID_REFS}),
pairs AS (
  SELECT p.id1, r.id2, (r.x2 - p.x1) * (r.x2 - p.x1) + (r.y2 - p.y1) * (r.y2 - p.y1) AS dist2 FROM p CROSS JOIN r
), nearest AS (
  SELECT id2, sqrt(dist2) AS d FROM pairs QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY dist2, id2) = 1
)
SELECT r.id2, count(n.d) AS n_sites, avg(n.d) AS mean_dist, max(n.d) AS max_dist
FROM r LEFT JOIN nearest n USING (id2) GROUP BY r.id2
"""

SITE_DENSITY_EXACT_SQL = f"""
WITH p AS ({_VALID_PROBES}), r AS ({_VALID_REFS})
SELECT r.id2, count(DISTINCT p.id1) AS n_near
FROM r LEFT JOIN p ON (p.x1 - r.x2) * (p.x1 - r.x2) + (p.y1 - r.y2) * (p.y1 - r.y2) <= 2000.0 * 2000.0
GROUP BY r.id2
"""

KNN_JOIN_VECTOR_SQL = """
WITH lens AS (
  SELECT len(embedding) AS n, count(*) AS c FROM embeddings WHERE embedding IS NOT NULL GROUP BY 1
), mode AS (SELECT n FROM lens ORDER BY c DESC, n LIMIT 1),
v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = (SELECT n FROM mode)
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
), pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
)
SELECT vec_id, neighbour_id, dist, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, neighbour_id) AS rank FROM pairs
) WHERE rank <= 5
"""
