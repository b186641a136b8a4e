SELECT pr.farm_code, CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(SUM(st.bins_tipped_weight) AS DECIMAL(24,2)) AS tipped_kg, CAST(SUM(st.cartons_weight) AS DECIMAL(24,2)) AS packed_kg,
       CASE WHEN SUM(st.bins_tipped_weight) = 0 THEN NULL
            ELSE CAST(SUM(st.cartons_weight) AS DOUBLE) * 100.0 / CAST(SUM(st.bins_tipped_weight) AS DOUBLE) END AS percent_packed
FROM production_runs pr JOIN production_run_stats st ON st.production_run_id = pr.id
WHERE st.bins_tipped_weight IS NOT NULL AND st.cartons_weight IS NOT NULL
GROUP BY pr.farm_code
