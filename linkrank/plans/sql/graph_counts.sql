-- Sizes of the link graph. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT (SELECT count(*) FROM (SELECT s FROM t UNION SELECT o FROM l)) AS pages, (SELECT count(DISTINCT s) FROM t) AS subjects, (SELECT count(*) FROM l) AS link_triples, (SELECT count(*) FROM (SELECT DISTINCT s, o FROM l)) AS distinct_links, (SELECT count(*) FROM (SELECT s FROM l UNION SELECT o FROM l)) AS link_endpoints, (SELECT count(*) FROM (SELECT DISTINCT s, o FROM l WHERE s = o)) AS self_links
