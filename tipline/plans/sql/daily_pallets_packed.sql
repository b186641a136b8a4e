SELECT packhouse_code, CAST(packed_date_time - INTERVAL 7 HOUR AS DATE) AS business_date,
       CAST(COUNT(*) AS BIGINT) AS pallets, CAST(SUM(passed) AS BIGINT) AS passed,
       CAST(SUM(rejected) AS BIGINT) AS rejected, CAST(SUM(not_inspected) AS BIGINT) AS not_inspected
FROM ({counted}) WHERE packed_date_time IS NOT NULL GROUP BY ALL
