"""Reference SQL (DuckDB dialect) for the link and word jobs, used by the tests."""

TWO_HOP_WEIGHTS_SQL = """
WITH a AS (SELECT src AS i, dst AS j, sum(weight) AS v FROM link_edges WHERE weight IS NOT NULL GROUP BY 1, 2)
SELECT a1.i, a2.j AS k, CAST(sum(a1.v * a2.v) AS BIGINT) AS v FROM a a1 JOIN a a2 ON a1.j = a2.i GROUP BY 1, 2
"""

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM link_edges WHERE weight IS NOT NULL
  UNION SELECT dst, src FROM link_edges WHERE weight IS NOT NULL
), nodes AS (SELECT DISTINCT a AS n FROM e),
r(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM r JOIN e ON r.m = e.a)
SELECT n AS node, min(m) AS component FROM r GROUP BY n
"""

HUB_REACH_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM link_edges WHERE weight IS NOT NULL AND src <> dst),
deg AS (SELECT dst AS node, count(*) AS d FROM e GROUP BY dst),
hubs AS (SELECT node AS hub FROM deg ORDER BY d DESC, node LIMIT 5),
h1 AS (SELECT hub, dst AS node FROM hubs JOIN e ON e.src = hub),
h2 AS (SELECT hub, node FROM h1 UNION SELECT h1.hub, e.dst FROM h1 JOIN e ON e.src = h1.node),
h3 AS (SELECT hub, node FROM h2 UNION SELECT h2.hub, e.dst FROM h2 JOIN e ON e.src = h2.node),
levels AS (
  SELECT hub, 1 AS hops, node FROM h1 UNION ALL SELECT hub, 2, node FROM h2 UNION ALL SELECT hub, 3, node FROM h3
), grid AS (SELECT hub, h AS hops FROM hubs, range(1, 4) t(h))
SELECT g.hub, CAST(g.hops AS INTEGER) AS hops, count(DISTINCT l.node) FILTER (WHERE l.node <> g.hub) AS reached
FROM grid g LEFT JOIN levels l ON l.hub = g.hub AND l.hops = g.hops GROUP BY 1, 2
"""

WORDS_CTE = r"""
WITH w AS (
  SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM ladder_words WHERE word IS NOT NULL
), words AS (SELECT word FROM w WHERE word <> ''),
blanks AS (
  SELECT word, i AS pos, substr(word, 1, i) AS pre, substr(word, i + 2) AS post FROM words, range(0, length(word)) t(i)
), nb AS (
  SELECT a.word, b.word AS neighbour, CAST(a.pos AS INTEGER) AS pos
  FROM blanks a JOIN blanks b ON a.pos = b.pos AND a.pre = b.pre AND a.post = b.post AND a.word <> b.word
), counts AS (SELECT word, count(*) AS n_neighbours FROM nb GROUP BY word)
"""

WORD_NEIGHBORS_SQL = WORDS_CTE + "SELECT word, neighbour, pos FROM nb"

WORD_DEGREE_SQL = WORDS_CTE + "SELECT word, n_neighbours FROM counts WHERE n_neighbours >= 15"

WORD_MOST_CHANGEABLE_SQL = WORDS_CTE + """
SELECT word, n_neighbours FROM counts WHERE n_neighbours = (SELECT max(n_neighbours) FROM counts)
"""
