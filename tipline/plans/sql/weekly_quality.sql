WITH placed AS (
  -- one row per pallet key: the run of its lowest numbered usable sequence in the week
  SELECT COALESCE(pallet_number, scrapped_pallet_number) AS pallet,
         arg_min(site, (pallet_sequence_number IS NULL, COALESCE(pallet_sequence_number, 0), ps.id)) AS site
  FROM pallet_sequences AS ps
  JOIN (SELECT run.id AS run_id, place.resource_code AS site
        FROM production_runs AS run JOIN resources AS place ON run.packhouse_resource_id = place.id)
    ON run_id = production_run_id
  WHERE weekofyear(ps.packed_date_time) = {week} {iso_year_filter}
    AND fg_product_id IN (SELECT id FROM fg_products)
  GROUP BY pallet),
judged AS (
  SELECT site, COUNT(*) AS n,
         COUNT(*) FILTER (qc_result_status = 'PASSED') AS good,
         COUNT(*) FILTER (qc_result_status = 'FAILED') AS bad,
         COUNT(*) FILTER (ppecb_inspection_id IS NULL) AS waiting
  FROM placed JOIN pallets ON pallet = pallets.pallet_number
  WHERE build_status = 'FULL'
  GROUP BY site)
SELECT code AS packhouse_code, COALESCE(n, 0) AS pallets_packed, COALESCE(good, 0) AS passed,
       COALESCE(bad, 0) AS rejected, COALESCE(waiting, 0) AS not_inspected,
       CAST(CASE WHEN n IS NULL THEN 0
                 WHEN good + bad + waiting > 0 THEN floor(100.0 * bad / (good + bad + waiting) + 0.5) END
            AS INTEGER) AS percent_rejected
FROM (SELECT DISTINCT code FROM {sites_values} AS listed(code)) LEFT JOIN judged ON site = code
ORDER BY code
