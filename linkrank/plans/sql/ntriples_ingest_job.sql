-- Triples of the first delivery of every path. (DuckDB; tables as views under their names)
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
ing AS (SELECT sc.file_id, sc.line_no, ch.dataset, sc.s, sc.p, sc.o FROM sc JOIN ch USING (file_id))
SELECT * FROM ing
