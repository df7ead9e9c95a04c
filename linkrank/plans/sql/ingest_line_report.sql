-- Per delivery: line counts by kind and whether it is loaded. (DuckDB; tables as views under their names)
WITH
c AS (
  SELECT file_id, line_no, value,
         CASE WHEN regexp_full_match(value, '(?s)^[ \t\n\r\f\v]*(?:#.*)?\z') THEN 'ignored'
              WHEN regexp_full_match(value, '(?s)^[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.])[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>)[ \t\n\r\f\v]*(<[^<> \t\n\r\f\v]*>|_:[^ \t\n\r\f\v<#]*[^ \t\n\r\f\v<#.]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<> \t\n\r\f\v]*>)?)[ \t\n\r\f\v]*\.[ \t\n\r\f\v]*(?:#.*)?\z') THEN 'valid'
              ELSE 'malformed' END AS kind
  FROM nt_lines),
ch AS (
  SELECT path, dataset, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rn FROM nt_files) WHERE rn = 1),
k AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE kind = 'valid') AS valid,
          count(*) FILTER (WHERE kind = 'ignored') AS ignored, count(*) FILTER (WHERE kind = 'malformed') AS malformed
      FROM c GROUP BY file_id)
SELECT f.file_id, f.path, f.dataset, coalesce(k.lines, 0) AS lines, coalesce(k.valid, 0) AS valid,
       coalesce(k.ignored, 0) AS ignored, coalesce(k.malformed, 0) AS malformed,
       f.file_id IN (SELECT file_id FROM ch) AS loaded
FROM nt_files f LEFT JOIN k USING (file_id)
