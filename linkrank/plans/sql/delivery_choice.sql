-- The delivery loaded for each path and the skipped ones. (DuckDB; tables as views under their names)
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rn FROM nt_files)
SELECT path,
       max(dataset) FILTER (WHERE rn = 1) AS dataset,
       max(file_id) FILTER (WHERE rn = 1) AS file_id,
       count(*) AS deliveries,
       coalesce(list(file_id ORDER BY file_id) FILTER (WHERE rn > 1), []::BIGINT[]) AS skipped
FROM ranked GROUP BY path
