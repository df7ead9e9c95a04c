-- Normalized PageRank, 10 steps, rescaled to sum to the page count. (DuckDB; tables as views under their names)
WITH RECURSIVE
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>'),
mm AS (SELECT s AS src, o AS dst FROM l),
deg AS (SELECT src, count(*)::DOUBLE AS d FROM mm GROUP BY src),
w AS (SELECT mm.src, mm.dst, deg.d FROM mm JOIN deg USING (src)),
u AS (SELECT s AS v FROM l UNION SELECT o FROM l),
r(i, v, x) AS (
  SELECT 0, v, 1.0::DOUBLE FROM u
  UNION ALL
  SELECT i + 1, v, 0.15::DOUBLE + 0.85::DOUBLE * sum(m)
  FROM (SELECT i, v, 0.0::DOUBLE AS m FROM r
        UNION ALL SELECT i, dst, x / d FROM r JOIN w ON v = src)
  WHERE i < 10
  GROUP BY i, v),
f AS (SELECT v, x FROM r WHERE i = 10),
ranks AS (SELECT v AS page, x * count(*) OVER () / sum(x) OVER () AS rank FROM f)
SELECT page, rank FROM ranks
