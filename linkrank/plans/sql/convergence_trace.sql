-- Per step of the classic run to tolerance 0.01: largest change, rank sum, pages moved. (DuckDB; tables as views under their names)
WITH RECURSIVE
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>'),
e AS (SELECT DISTINCT s AS src, o AS dst FROM l),
deg AS (SELECT src, count(*)::DOUBLE AS d FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, deg.d FROM e JOIN deg USING (src)),
u AS (SELECT s AS v FROM t UNION SELECT o FROM l),
r(i, v, x, dx) AS (
  SELECT 0, v, 1.0::DOUBLE, 1e308::DOUBLE FROM u
  UNION ALL
  SELECT i + 1, v, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(m), abs((1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(m) - sum(prev))
  FROM (SELECT i, v, 0.0::DOUBLE AS m, x AS prev FROM r
        UNION ALL SELECT i, dst, x / d, 0.0::DOUBLE FROM r JOIN w ON v = src)
  WHERE i < 200 AND (SELECT max(dx) FROM r) >= 0.01
  GROUP BY i, v),
steps AS (SELECT i, max(dx) AS max_delta, sum(x) AS rank_sum, count(*) FILTER (WHERE dx >= 0.01) AS moved FROM r WHERE i >= 1 GROUP BY i)
SELECT i::INTEGER AS step, max_delta, rank_sum, moved FROM steps
