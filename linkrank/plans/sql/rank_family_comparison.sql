-- Classic and normalized 10-step ranks side by side. (DuckDB; tables as views under their names)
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
  WHERE i < 10 AND (SELECT max(dx) FROM r) >= 0
  GROUP BY i, v),
c AS (SELECT v AS page, x AS rank FROM r WHERE i = 10),
mm AS (SELECT s AS src, o AS dst FROM l),
ndeg AS (SELECT src, count(*)::DOUBLE AS d FROM mm GROUP BY src),
nw AS (SELECT mm.src, mm.dst, ndeg.d FROM mm JOIN ndeg USING (src)),
nu AS (SELECT s AS v FROM l UNION SELECT o FROM l),
nr(i, v, x) AS (
  SELECT 0, v, 1.0::DOUBLE FROM nu
  UNION ALL
  SELECT i + 1, v, 0.15::DOUBLE + 0.85::DOUBLE * sum(m)
  FROM (SELECT i, v, 0.0::DOUBLE AS m FROM nr UNION ALL SELECT i, dst, x / d FROM nr JOIN nw ON v = src)
  WHERE i < 10 GROUP BY i, v),
nf AS (SELECT v AS page, x * count(*) OVER () / sum(x) OVER () AS rank FROM nr WHERE i = 10)
SELECT c.page, c.rank AS classic_rank, nf.rank AS normalized_rank FROM c LEFT JOIN nf USING (page)
