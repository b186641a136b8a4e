WITH j AS (SELECT pr.line_code, CAST(date_trunc('month', pr.created_at) AS DATE) AS month,
                  CASE WHEN st.bins_tipped_weight IS NOT NULL AND st.cartons_weight IS NOT NULL THEN st.bins_tipped_weight END AS t,
                  CASE WHEN st.bins_tipped_weight IS NOT NULL AND st.cartons_weight IS NOT NULL THEN st.cartons_weight END AS c
           FROM production_runs pr JOIN production_run_stats st ON st.production_run_id = pr.id)
SELECT line_code, month, CAST(COUNT(*) AS BIGINT) AS runs, CAST(SUM(t) AS DECIMAL(24,2)) AS tipped_kg,
       CAST(SUM(c) AS DECIMAL(24,2)) AS packed_kg,
       CASE WHEN SUM(t) IS NULL OR SUM(t) = 0 THEN NULL ELSE CAST(SUM(c) AS DOUBLE) * 100.0 / CAST(SUM(t) AS DOUBLE) END AS percent_packed
FROM j GROUP BY ALL
