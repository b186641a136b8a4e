WITH c AS (
  SELECT c.*, ps.carton_quantity AS q, pr.farm_code, SUM(ps.carton_quantity) OVER (PARTITION BY c.pallet_key) AS whole
  FROM ({contents}) c JOIN pallet_sequences ps ON ps.id = c.sequence_id JOIN production_runs pr ON pr.id = ps.production_run_id
  WHERE c.build_status = 'FULL'),
s AS (SELECT pallet_number, SUM(fruit_checked) AS checked, SUM(fruit_defective) AS defective
      FROM pallet_samples WHERE fruit_defective IS NOT NULL GROUP BY 1),
f AS (
  SELECT farm_code, CAST(date_trunc('month', packed_date_time) AS DATE) AS month, SUM(q) AS cartons,
         COALESCE(SUM(q) FILTER (qc_result_status IN ('PASSED', 'FAILED')), 0) AS judged,
         COALESCE(SUM(q) FILTER (qc_result_status = 'FAILED'), 0) AS rejected,
         COALESCE(SUM(s.checked * q / CAST(whole AS DOUBLE)) FILTER (whole > 0), 0.0) AS checked,
         COALESCE(SUM(s.defective * q / CAST(whole AS DOUBLE)) FILTER (whole > 0), 0.0) AS defective
  FROM c LEFT JOIN s ON s.pallet_number = c.pallet_key GROUP BY ALL)
SELECT farm_code, month, CAST(cartons AS BIGINT) AS cartons, CAST(judged AS BIGINT) AS judged, CAST(rejected AS BIGINT) AS rejected,
       CASE WHEN judged > 0 THEN 100.0 * rejected / judged END AS percent_rejected, checked, defective,
       CASE WHEN checked > 0 THEN 100.0 * defective / checked END AS percent_defective FROM f
