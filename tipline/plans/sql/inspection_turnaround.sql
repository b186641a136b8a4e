WITH filled AS (SELECT pallet_number, MIN(changed_at) AS full_at FROM pallet_changes WHERE build_status = 'FULL' GROUP BY 1),
waits AS (
  SELECT f.pallet_number, f.full_at,
         (SELECT MIN(changed_at) FROM pallet_changes c WHERE c.pallet_number = f.pallet_number AND c.changed_at >= f.full_at
            AND c.qc_result_status IN ('PASSED', 'FAILED')) AS judged_at,
         (SELECT COUNT(DISTINCT qc_result_status) FROM pallet_changes c WHERE c.pallet_number = f.pallet_number AND c.changed_at >= f.full_at
            AND c.qc_result_status IN ('PASSED', 'FAILED')) AS verdicts
  FROM filled f)
SELECT s.packhouse_code, CAST(isoyear(full_at) AS INTEGER) AS iso_year, CAST(weekofyear(full_at) AS INTEGER) AS iso_week,
       COUNT(*) AS pallets, COUNT(judged_at) AS judged,
       MEDIAN((epoch_us(judged_at) - epoch_us(full_at)) / 3600000000.0) AS median_wait_hours,
       COUNT(*) FILTER (verdicts = 2) AS overturned
FROM waits w JOIN ({first_sequence_per_pallet}) s ON s.pallet_key = w.pallet_number GROUP BY ALL
