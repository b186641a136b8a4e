SELECT line_code, CAST(COUNT(*) AS BIGINT) AS open_runs, MAX(id) AS shown_run
FROM production_runs
WHERE id IS NOT NULL AND production_run_status IN ('active', 'reconfiguring')
  AND production_run_stage IN ('bintipping_only', 'bintipping_plus', 'carton_labeling_plus')
GROUP BY line_code HAVING COUNT(*) >= 2
