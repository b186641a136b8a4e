SELECT pr.id AS production_run_id, pr.line_code, {packout} AS percent_packed
FROM production_runs pr LEFT JOIN production_run_stats st ON st.production_run_id = pr.id
