-- Distinct sources and link triples per target. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT o AS page, count(DISTINCT s) AS in_links, count(*) AS in_link_rows FROM l GROUP BY o
