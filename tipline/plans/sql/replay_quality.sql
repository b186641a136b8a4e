WITH ticks AS ({ticks}),
candidates AS (
  SELECT COALESCE(ps.pallet_number, ps.scrapped_pallet_number) AS pallet_key, ps.id, ps.pallet_sequence_number,
         r.resource_code AS packhouse_code, ps.packed_date_time
  FROM pallet_sequences ps
  JOIN production_runs pr ON pr.id = ps.production_run_id
  JOIN resources r ON r.id = pr.packhouse_resource_id
  WHERE ps.fg_product_id IN (SELECT id FROM fg_products)),
firsts AS (
  SELECT DISTINCT ON (t.tick, c.pallet_key) t.tick, c.pallet_key, c.packhouse_code
  FROM ticks t JOIN candidates c ON c.packed_date_time <= t.tick AND weekofyear(c.packed_date_time) = weekofyear(t.tick)
  ORDER BY t.tick, c.pallet_key, c.pallet_sequence_number ASC NULLS LAST, c.id),
states AS (SELECT *, LEAD(changed_at) OVER (PARTITION BY pallet_number ORDER BY changed_at, id) AS until FROM pallet_changes),
counts AS (
  SELECT f.tick, f.packhouse_code, COUNT(*) AS n, COUNT(*) FILTER (s.qc_result_status = 'PASSED') AS passed,
         COUNT(*) FILTER (s.qc_result_status = 'FAILED') AS rejected, COUNT(*) FILTER (s.ppecb_inspection_id IS NULL) AS open
  FROM firsts f JOIN states s ON s.pallet_number = f.pallet_key AND s.changed_at <= f.tick
                             AND (s.until IS NULL OR s.until > f.tick) AND s.build_status = 'FULL'
  GROUP BY ALL)
SELECT t.tick, v.site AS packhouse_code, COALESCE(n, 0) AS pallets_packed, COALESCE(passed, 0) AS passed,
       COALESCE(rejected, 0) AS rejected, COALESCE(open, 0) AS not_inspected,
       CAST(CASE WHEN n IS NULL THEN 0 WHEN passed + rejected + open > 0
                 THEN (200 * rejected + passed + rejected + open) // (2 * (passed + rejected + open)) END AS INTEGER) AS percent_rejected
FROM ticks t CROSS JOIN (SELECT DISTINCT * FROM {sites_values} AS v(site)) v
LEFT JOIN counts c ON c.tick = t.tick AND c.packhouse_code = v.site
