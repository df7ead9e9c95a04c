-- Links stored more than once. (DuckDB; tables as views under their names)
WITH
t AS (SELECT s, p, o, g FROM rdf_triples),
l AS (SELECT s, o, g FROM t WHERE p = '<http://data.example.org/def/references>')
SELECT s AS src, o AS dst, count(*) AS copies, count(DISTINCT g) + max(CASE WHEN g IS NULL THEN 1 ELSE 0 END) AS graphs FROM l GROUP BY s, o HAVING count(*) >= 2
