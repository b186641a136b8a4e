SELECT packhouse_code, CAST(tipped_date_time - INTERVAL 7 HOUR AS DATE) AS business_date,
       CAST(COALESCE(SUM(weight), 0) AS DOUBLE) AS crates
FROM ({weighted}) WHERE tipped_date_time IS NOT NULL GROUP BY ALL
