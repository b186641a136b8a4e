WITH stored AS (
  SELECT 'pallets.build_status' AS source, build_status AS value, ['FULL', 'PARTIAL'] AS known FROM pallets
  UNION ALL SELECT 'pallets.qc_result_status', qc_result_status, ['PASSED', 'FAILED', 'PENDING'] FROM pallets
  UNION ALL SELECT 'production_runs.production_run_status', production_run_status,
                   ['active', 'reconfiguring', 'completed', 'cancelled'] FROM production_runs
  UNION ALL SELECT 'production_runs.production_run_stage', production_run_stage,
                   ['pre_run', 'bintipping_only', 'bintipping_plus', 'carton_labeling_plus', 'labeling_only', 'completed'] FROM production_runs
  UNION ALL SELECT 'production_runs.line_code', line_code,
                   CASE WHEN regexp_full_match(trim(line_code), '[0-9]+') THEN [trim(line_code)] ELSE [] END FROM production_runs)
SELECT source, value, list_filter(known, lambda k: lower(k) = lower(trim(value)))[1] AS corrected, COUNT(*) AS rows
FROM stored WHERE value IS NOT NULL AND NOT list_contains(known, value) GROUP BY ALL
