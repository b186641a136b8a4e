SELECT pr.id AS production_run_id, pr.line_code, pr.production_run_status, pr.production_run_stage,
       pr.production_run_number, pr.production_run_code, pr.farm_code, pr.batch_code,
       pr.product_class_id, pr.treatment_id, pr.track_indicator_id, pr.size_id, pr.rank,
       st.bins_tipped, st.bins_tipped_weight, st.cartons_printed, st.cartons_weight, st.pallets_completed,
       {packout} AS percent_packed
FROM production_runs pr
LEFT JOIN production_run_stats st ON st.production_run_id = pr.id
WHERE pr.id IS NOT NULL AND pr.line_code IN {lines_in}
  AND pr.production_run_status IN ('active', 'reconfiguring')
  AND pr.production_run_stage IN ('bintipping_only', 'bintipping_plus', 'carton_labeling_plus')
