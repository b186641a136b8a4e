-- shared: pallet_contents
SELECT ps.id AS sequence_id, COALESCE(ps.pallet_number, ps.scrapped_pallet_number) AS pallet_key,
       ps.pallet_sequence_number, r.resource_code AS packhouse_code, ps.packed_date_time,
       p.build_status, p.qc_result_status, p.ppecb_inspection_id
FROM pallet_sequences ps
JOIN pallets p ON p.pallet_number = COALESCE(ps.pallet_number, ps.scrapped_pallet_number)
JOIN production_runs pr ON pr.id = ps.production_run_id
JOIN resources r ON r.id = pr.packhouse_resource_id
WHERE ps.fg_product_id IN (SELECT id FROM fg_products)
