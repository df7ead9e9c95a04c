-- Literal objects of the link predicate. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT o, count(*) AS rows, count(DISTINCT s) AS sources FROM l WHERE starts_with(o, '"') GROUP BY o
