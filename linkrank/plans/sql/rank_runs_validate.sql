-- First failing setting of each requested run. (DuckDB; tables as views under their names)
SELECT run_id, reason IS NULL AS valid, reason FROM (
SELECT run_id, CASE
  WHEN dataset NOT IN ('encyclo', 'wikimirror', 'commons', 'store') THEN 'dataset'
  WHEN length(predicate) = 0 OR regexp_matches(predicate, '[ \t\n\r\f\v<>]') THEN 'predicate'
  WHEN family NOT IN ('classic', 'normalized') THEN 'family'
  WHEN mode NOT IN ('fixed', 'tolerance') THEN 'mode'
  WHEN mode = 'fixed' AND (iterations IS NULL OR iterations < CASE WHEN family = 'classic' THEN 0 ELSE 1 END) THEN 'iterations'
  WHEN mode = 'tolerance' AND iterations IS NOT NULL THEN 'iterations'
  WHEN mode = 'tolerance' AND (tolerance IS NULL OR isnan(tolerance) OR tolerance <= 0) THEN 'tolerance'
  WHEN mode = 'fixed' AND tolerance IS NOT NULL THEN 'tolerance'
  WHEN family = 'normalized' AND coalesce(consider_total_pages, false) THEN 'consider_total_pages'
  WHEN top_k IS NULL OR top_k < 1 THEN 'top_k'
  END AS reason
FROM rank_runs)
