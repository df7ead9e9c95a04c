-- Every stored link to the hub page. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT s, p, o FROM t WHERE p = '<http://data.example.org/def/references>' AND o = '<http://data.example.org/id/Reference_Hub>'
