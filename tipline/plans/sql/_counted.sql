-- shared: full pallets at their first sequence, with flags and that sequence's packed time
SELECT f.pallet_key, f.packhouse_code, c.packed_date_time,
       CASE WHEN p.qc_result_status = 'PASSED' THEN 1 ELSE 0 END AS passed,
       CASE WHEN p.qc_result_status = 'FAILED' THEN 1 ELSE 0 END AS rejected,
       CASE WHEN p.ppecb_inspection_id IS NULL THEN 1 ELSE 0 END AS not_inspected
FROM ({first_sequence_per_pallet}) f
JOIN pallets p ON p.pallet_number = f.pallet_key AND p.build_status = 'FULL'
JOIN ({contents}) c ON c.sequence_id = f.sequence_id
