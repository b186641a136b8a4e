SELECT id AS bin_id, tipped_date_time,
       CASE WHEN hour(tipped_date_time) BETWEEN 7 AND 17 THEN 'day' ELSE 'night' END AS period,
       CAST(tipped_date_time - INTERVAL 7 HOUR AS DATE) AS business_date,
       CASE WHEN m BETWEEN 301 AND 600 THEN '10-00' WHEN m BETWEEN 601 AND 840 THEN '14-00'
            WHEN m BETWEEN 841 AND 1020 THEN '17-00' WHEN m BETWEEN 1021 AND 1260 THEN '21-00'
            WHEN m >= 1261 OR m <= 20 THEN '00-20' ELSE '03-00' END AS checkpoint
FROM (SELECT *, hour(tipped_date_time) * 60 + minute(tipped_date_time) AS m FROM bins)
WHERE tipped_date_time IS NOT NULL
