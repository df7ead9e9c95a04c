-- Distinct targets and link triples per source. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT s AS src, count(DISTINCT o) AS out_degree, count(*) AS link_rows FROM l GROUP BY s
