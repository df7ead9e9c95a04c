-- Normalized PageRank spreading increments above 0.01, rescaled. (DuckDB; tables as views under their names)
WITH RECURSIVE
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>'),
mm AS (SELECT s AS src, o AS dst FROM l),
deg AS (SELECT src, count(*)::DOUBLE AS d FROM mm GROUP BY src),
w AS (SELECT mm.src, mm.dst, deg.d FROM mm JOIN deg USING (src)),
u AS (SELECT s AS v FROM l UNION SELECT o FROM l),
r(i, v, dx) AS (
  SELECT 0, v, 0.15::DOUBLE FROM u
  UNION ALL
  SELECT i + 1, dst, 0.85::DOUBLE * sum(dx / d) FROM r JOIN w ON v = src WHERE dx > 0.01 GROUP BY i, dst),
f AS (SELECT v, sum(dx) AS x FROM r GROUP BY v),
ranks AS (SELECT v AS page, x * count(*) OVER () / sum(x) OVER () AS rank FROM f)
SELECT page, rank FROM ranks
