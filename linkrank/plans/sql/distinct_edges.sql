-- One row per distinct link. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT DISTINCT s AS src, o AS dst FROM l
