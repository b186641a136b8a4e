WITH ticks AS ({ticks}),
states AS (
  SELECT t.tick, r.*, pr.line_code
  FROM ticks t JOIN production_run_readings r ON r.read_at <= t.tick
  JOIN production_runs pr ON pr.id = r.production_run_id AND pr.line_code IN {lines_in}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY t.tick, r.production_run_id ORDER BY r.read_at DESC, r.id DESC) = 1),
packed AS (
  SELECT *, CASE WHEN cartons_weight IS NOT NULL AND COALESCE(bins_tipped_weight, 1) <> 0
                 THEN ROUND(CAST(cartons_weight AS DOUBLE) * 100 / CAST(COALESCE(bins_tipped_weight, 1) AS DOUBLE)) END AS percent
  FROM states
  WHERE production_run_status IN ('active', 'reconfiguring')
    AND production_run_stage IN ('bintipping_only', 'bintipping_plus', 'carton_labeling_plus'))
SELECT tick, production_run_id, line_code, production_run_status, production_run_stage, bins_tipped, bins_tipped_weight,
       cartons_printed, cartons_weight, pallets_completed,
       CAST(CASE WHEN ABS(percent) < 1000 THEN percent END AS INTEGER) AS percent_packed,
       production_run_id = MAX(production_run_id) OVER (PARTITION BY tick, line_code) AS shown
FROM packed
