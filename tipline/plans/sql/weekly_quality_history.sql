WITH c AS (
  SELECT COALESCE(ps.pallet_number, ps.scrapped_pallet_number) AS pallet_key, ps.id, ps.pallet_sequence_number,
         r.resource_code AS packhouse_code, isoyear(ps.packed_date_time) AS y, weekofyear(ps.packed_date_time) AS w
  FROM pallet_sequences ps
  JOIN production_runs pr ON pr.id = ps.production_run_id
  JOIN resources r ON r.id = pr.packhouse_resource_id
  JOIN fg_products fg ON fg.id = ps.fg_product_id
  WHERE ps.packed_date_time IS NOT NULL),
f AS (SELECT DISTINCT ON (y, w, pallet_key) * FROM c ORDER BY y, w, pallet_key, pallet_sequence_number ASC NULLS LAST, id),
g AS (
  SELECT f.packhouse_code, f.y, f.w, COUNT(*) AS n,
         SUM(CASE WHEN p.qc_result_status = 'PASSED' THEN 1 ELSE 0 END) AS passed,
         SUM(CASE WHEN p.qc_result_status = 'FAILED' THEN 1 ELSE 0 END) AS rejected,
         SUM(CASE WHEN p.ppecb_inspection_id IS NULL THEN 1 ELSE 0 END) AS not_inspected
  FROM f JOIN pallets p ON p.pallet_number = f.pallet_key AND p.build_status = 'FULL'
  GROUP BY ALL)
SELECT packhouse_code, CAST(y AS INTEGER) AS iso_year, CAST(w AS INTEGER) AS iso_week,
       CAST(n AS BIGINT) AS pallets_packed, CAST(passed AS BIGINT) AS passed, CAST(rejected AS BIGINT) AS rejected,
       CAST(not_inspected AS BIGINT) AS not_inspected,
       CAST(CASE WHEN passed + rejected + not_inspected > 0
                 THEN (200 * rejected + passed + rejected + not_inspected) // (2 * (passed + rejected + not_inspected)) END AS INTEGER) AS percent_rejected
FROM g
