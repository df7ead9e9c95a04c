-- Encyclo ranked 10 steps in both families; each family's 20 best pages. (DuckDB; tables as views under their names)
WITH RECURSIVE
c AS (
  SELECT file_id, line_no, value,
         CASE WHEN regexp_full_match(value, '(?s)^[ \t\n\r\f\v]*(?:#.*)?\z') THEN 'ignored'
              WHEN regexp_full_match(value, '(?s)^[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.])[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>)[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<> \t\n\r\f\v]*>)?)[ \t\n\r\f\v]*\.[ \t\n\r\f\v]*(?:#.*)?\z') THEN 'valid'
              ELSE 'malformed' END AS kind
  FROM nt_lines),
sc AS (
  SELECT file_id, line_no, kind,
         regexp_extract(value, '(?s)^[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.])[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>)[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<> \t\n\r\f\v]*>)?)[ \t\n\r\f\v]*\.[ \t\n\r\f\v]*(?:#.*)?\z', 1) AS s,
         regexp_extract(value, '(?s)^[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.])[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>)[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<> \t\n\r\f\v]*>)?)[ \t\n\r\f\v]*\.[ \t\n\r\f\v]*(?:#.*)?\z', 2) AS p,
         regexp_extract(value, '(?s)^[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.])[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>)[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<> \t\n\r\f\v]*>)?)[ \t\n\r\f\v]*\.[ \t\n\r\f\v]*(?:#.*)?\z', 3) AS o
  FROM c WHERE kind = 'valid'),
ch AS (
  SELECT path, dataset, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rn FROM nt_files) WHERE rn = 1),
ing AS (SELECT sc.file_id, sc.line_no, ch.dataset, sc.s, sc.p, sc.o FROM sc JOIN ch USING (file_id)),
t AS (SELECT s, p, o FROM ing WHERE dataset = 'encyclo'),
l AS (SELECT s, o FROM t WHERE p = '<http://kb.example.org/ontology/linksTo>'),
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
cr AS (SELECT v AS page, x AS rank FROM r WHERE i = (SELECT max(i) FROM r)),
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
nf AS (SELECT v AS page, x * count(*) OVER () / sum(x) OVER () AS rank FROM nr WHERE i = 10),
allr AS (SELECT 'classic' AS family, '<http://property/pageRank>' AS p, page, rank FROM cr UNION ALL SELECT 'normalized', '<http://property/graphXPageRank>', page, rank FROM nf),
pos AS (SELECT family, row_number() OVER (PARTITION BY family ORDER BY rank DESC, page)::INTEGER AS position, page AS s, p, rank FROM allr WHERE NOT starts_with(page, '"'))
SELECT * FROM pos WHERE position <= 20
