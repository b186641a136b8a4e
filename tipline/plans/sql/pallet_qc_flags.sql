SELECT pallet_number,
       CAST(CASE WHEN qc_result_status = 'PASSED' THEN 1 ELSE 0 END AS INTEGER) AS passed,
       CAST(CASE WHEN qc_result_status = 'FAILED' THEN 1 ELSE 0 END AS INTEGER) AS rejected,
       CAST(CASE WHEN ppecb_inspection_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS not_inspected
FROM pallets
