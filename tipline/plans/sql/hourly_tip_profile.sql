WITH w AS (SELECT packhouse_code, hour(tipped_date_time) AS h,
                  CAST(tipped_date_time - INTERVAL 7 HOUR AS DATE) AS d, weight
           FROM ({weighted}) WHERE tipped_date_time IS NOT NULL),
days AS (SELECT packhouse_code, COUNT(DISTINCT d) AS days FROM w GROUP BY packhouse_code)
SELECT w.packhouse_code, CAST(w.h AS INTEGER) AS hour, CAST(days.days AS BIGINT) AS days,
       CAST(COALESCE(SUM(w.weight), 0) AS DOUBLE) AS crates,
       CAST(COALESCE(SUM(w.weight), 0) AS DOUBLE) / days.days AS avg_crates
FROM w JOIN days USING (packhouse_code) GROUP BY w.packhouse_code, w.h, days.days
