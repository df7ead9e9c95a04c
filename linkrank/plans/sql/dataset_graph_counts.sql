-- Size of each dataset's link graph. (DuckDB; tables as views under their names)
WITH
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
uu AS (SELECT dataset, s AS v FROM t UNION SELECT dataset, o FROM l),
vv AS (SELECT dataset, s AS v FROM l UNION SELECT dataset, o FROM l),
ee AS (SELECT DISTINCT dataset, s, o FROM l)
SELECT links.dataset,
  (SELECT count(*) FROM uu WHERE uu.dataset = links.dataset) AS pages,
  (SELECT count(DISTINCT s) FROM t WHERE t.dataset = links.dataset) AS subjects,
  (SELECT count(*) FROM l WHERE l.dataset = links.dataset) AS link_triples,
  (SELECT count(*) FROM ee WHERE ee.dataset = links.dataset) AS distinct_links,
  (SELECT count(*) FROM vv WHERE vv.dataset = links.dataset) AS link_endpoints,
  (SELECT count(*) FROM ee WHERE ee.dataset = links.dataset AND s = o) AS self_links
FROM links
