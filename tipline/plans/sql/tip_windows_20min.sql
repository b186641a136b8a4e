WITH w AS (SELECT *, CAST(tipped_date_time AS DATE) AS day0,
                  epoch_us(tipped_date_time) - epoch_us(CAST(CAST(tipped_date_time AS DATE) AS TIMESTAMP)) AS us
           FROM ({weighted}) WHERE tipped_date_time IS NOT NULL)
SELECT shift_id, packhouse_code,
       CAST(day0 AS TIMESTAMP) + (CAST(ceil(us / 1200000000.0) AS BIGINT) * 1200) * INTERVAL 1 SECOND AS window_end,
       CAST(COUNT(*) AS BIGINT) AS bins, CAST(COALESCE(SUM(weight), 0) AS DOUBLE) AS crates
FROM w GROUP BY ALL
