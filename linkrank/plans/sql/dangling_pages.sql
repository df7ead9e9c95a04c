-- Pages without an out-link. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT s AS page FROM t UNION SELECT o FROM l EXCEPT SELECT s FROM l
