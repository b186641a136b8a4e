WITH s AS (
  SELECT r.resource_code AS packhouse_code, CAST(sh.start_date_time - INTERVAL 7 HOUR AS DATE) AS business_date,
         st.day_night_or_custom AS k,
         COALESCE(SUM(running_hours_at_10), 0) AS h1, COALESCE(SUM(running_hours_at_14), 0) AS h2,
         COALESCE(SUM(running_hours_at_17), 0) AS h3, COALESCE(SUM(running_hours_at_21), 0) AS h4,
         COALESCE(SUM(running_hours_at_0020), 0) AS h5, COALESCE(SUM(running_hours_at_03), 0) AS h6
  FROM shifts sh JOIN shift_types st ON st.id = sh.shift_type_id JOIN resources r ON r.id = st.packhouse_resource_id
  WHERE sh.start_date_time IS NOT NULL GROUP BY ALL),
l AS (SELECT s.packhouse_code, s.business_date, s.k, x.i, x.checkpoint,
             CASE x.i WHEN 1 THEN h1 WHEN 2 THEN h2 WHEN 3 THEN h3 WHEN 4 THEN h4 WHEN 5 THEN h5 ELSE h6 END AS hours
      FROM s CROSS JOIN (VALUES (1, '10-00'), (2, '14-00'), (3, '17-00'), (4, '21-00'), (5, '00-20'), (6, '03-00')) x(i, checkpoint))
SELECT packhouse_code, business_date, CAST(k AS INTEGER) AS shift_kind,
       CAST(CASE WHEN k = 1 THEN i - 3 ELSE i END AS INTEGER) AS position, checkpoint, CAST(hours AS DOUBLE) AS hours
FROM l WHERE (k = 0 AND i <= 3) OR (k = 1 AND i >= 4) OR k IS NULL OR k NOT IN (0, 1)
