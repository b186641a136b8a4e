WITH d AS (
  SELECT DISTINCT b.id, r.resource_code AS packhouse_code, CAST(b.tipped_date_time - INTERVAL 7 HOUR AS DATE) AS business_date,
         (epoch_us(b.recorded_at) - epoch_us(b.tipped_date_time)) // 1000000 AS delay_floor,
         epoch_us(b.recorded_at) - epoch_us(b.tipped_date_time) AS delay_us
  FROM bins b JOIN shifts s ON s.id = b.shift_id JOIN shift_types st ON st.id = s.shift_type_id
  JOIN resources r ON r.id = st.packhouse_resource_id WHERE b.tipped_date_time IS NOT NULL),
d2 AS (SELECT *, CAST(trunc(delay_us / 1000000.0) AS BIGINT) AS delay FROM d)
SELECT packhouse_code, business_date, CAST(COUNT(*) AS BIGINT) AS bins,
       CAST(COUNT(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_1h,
       CAST(COUNT(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_1d,
       CAST(MAX(delay) AS BIGINT) AS max_delay_s
FROM d2 GROUP BY ALL
