SELECT 'bins.shift_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE shift_id IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT id FROM shifts)) AS BIGINT) AS orphans
FROM bins
UNION ALL
SELECT 'bins.rmt_product_id', COUNT(*), COUNT(*) FILTER (WHERE rmt_product_id IS NULL),
       COUNT(*) FILTER (WHERE rmt_product_id IS NOT NULL AND rmt_product_id NOT IN (SELECT id FROM rmt_products)) FROM bins
UNION ALL
SELECT 'shifts.shift_type_id', COUNT(*), COUNT(*) FILTER (WHERE shift_type_id IS NULL),
       COUNT(*) FILTER (WHERE shift_type_id IS NOT NULL AND shift_type_id NOT IN (SELECT id FROM shift_types)) FROM shifts
UNION ALL
SELECT 'rmt_products.rmt_variety_id', COUNT(*), COUNT(*) FILTER (WHERE rmt_variety_id IS NULL),
       COUNT(*) FILTER (WHERE rmt_variety_id IS NOT NULL AND rmt_variety_id NOT IN (SELECT id FROM rmt_varieties)) FROM rmt_products
UNION ALL
SELECT 'pallet_sequences.production_run_id', COUNT(*), COUNT(*) FILTER (WHERE production_run_id IS NULL),
       COUNT(*) FILTER (WHERE production_run_id IS NOT NULL AND production_run_id NOT IN (SELECT id FROM production_runs)) FROM pallet_sequences
UNION ALL
SELECT 'pallet_sequences.fg_product_id', COUNT(*), COUNT(*) FILTER (WHERE fg_product_id IS NULL),
       COUNT(*) FILTER (WHERE fg_product_id IS NOT NULL AND fg_product_id NOT IN (SELECT id FROM fg_products)) FROM pallet_sequences
UNION ALL
SELECT 'pallet_sequences.pallet_number', COUNT(*),
       COUNT(*) FILTER (WHERE COALESCE(pallet_number, scrapped_pallet_number) IS NULL),
       COUNT(*) FILTER (WHERE COALESCE(pallet_number, scrapped_pallet_number) IS NOT NULL
                        AND COALESCE(pallet_number, scrapped_pallet_number) NOT IN (SELECT pallet_number FROM pallets))
FROM pallet_sequences
