-- Each source's sorted distinct targets. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT s AS src, list_sort(list(DISTINCT o)) AS targets FROM l GROUP BY s
