-- The 10 best pages of each dataset after 10 classic steps. (DuckDB; tables as views under their names)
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
links(dataset, link) AS (VALUES ('encyclo', '<http://kb.example.org/ontology/linksTo>'), ('wikimirror', '<https://wiki.example.net/prop/outLink>'), ('commons', '<http://media.example.com/prop/outlink>')),
t AS (SELECT ing.*, links.link FROM ing JOIN links USING (dataset)),
l AS (SELECT dataset, s, o FROM t WHERE p = link),
e AS (SELECT DISTINCT dataset, s AS src, o AS dst FROM l),
deg AS (SELECT dataset, src, count(*)::DOUBLE AS d FROM e GROUP BY dataset, src),
w AS (SELECT e.dataset, e.src, e.dst, deg.d FROM e JOIN deg USING (dataset, src)),
u AS (SELECT dataset, s AS v FROM t UNION SELECT dataset, o FROM l),
r(i, dataset, v, x, dx) AS (
  SELECT 0, dataset, v, 1.0::DOUBLE, 1e308::DOUBLE FROM u
  UNION ALL
  SELECT i + 1, dataset, v, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(m), abs((1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(m) - sum(prev))
  FROM (SELECT i, dataset, v, 0.0::DOUBLE AS m, x AS prev FROM r
        UNION ALL SELECT i, r.dataset, dst, x / d, 0.0::DOUBLE FROM r JOIN w ON r.dataset = w.dataset AND v = src)
  WHERE i < 10 AND (SELECT max(dx) FROM r) >= 0
  GROUP BY i, dataset, v),
ranks AS (SELECT dataset, v AS page, x AS rank FROM r WHERE i = 10),
pos AS (SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY rank DESC, page)::INTEGER AS position, page, rank FROM ranks)
SELECT * FROM pos WHERE position <= 10
