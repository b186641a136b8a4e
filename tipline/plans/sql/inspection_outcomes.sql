SELECT ppecb_inspection_id, CAST(COUNT(*) AS BIGINT) AS pallets,
       CAST(COUNT(*) FILTER (WHERE qc_result_status = 'PASSED') AS BIGINT) AS passed,
       CAST(COUNT(*) FILTER (WHERE qc_result_status = 'FAILED') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE qc_result_status IS NULL OR qc_result_status NOT IN ('PASSED', 'FAILED')) AS BIGINT) AS other,
       MIN(updated_at) AS first_update, MAX(updated_at) AS last_update
FROM pallets WHERE ppecb_inspection_id IS NOT NULL GROUP BY ppecb_inspection_id
