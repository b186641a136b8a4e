WITH act AS (
  SELECT r.resource_code AS packhouse_code, st.day_night_or_custom AS k, s.*
  FROM shifts s JOIN shift_types st ON st.id = s.shift_type_id
  JOIN resources r ON r.id = st.packhouse_resource_id
  WHERE {as_of} BETWEEN s.start_date_time AND s.end_date_time AND r.resource_code IN {sites_in}),
sums AS (
  SELECT packhouse_code, k,
         COALESCE(SUM(running_hours_at_10), 0) AS h1, COALESCE(SUM(running_hours_at_14), 0) AS h2,
         COALESCE(SUM(running_hours_at_17), 0) AS h3, COALESCE(SUM(running_hours_at_21), 0) AS h4,
         COALESCE(SUM(running_hours_at_0020), 0) AS h5, COALESCE(SUM(running_hours_at_03), 0) AS h6
  FROM act GROUP BY packhouse_code, k),
longf AS (
  SELECT packhouse_code, k, 1 AS i, '10-00' AS checkpoint, h1 AS hours FROM sums
  UNION ALL SELECT packhouse_code, k, 2, '14-00', h2 FROM sums
  UNION ALL SELECT packhouse_code, k, 3, '17-00', h3 FROM sums
  UNION ALL SELECT packhouse_code, k, 4, '21-00', h4 FROM sums
  UNION ALL SELECT packhouse_code, k, 5, '00-20', h5 FROM sums
  UNION ALL SELECT packhouse_code, k, 6, '03-00', h6 FROM sums)
SELECT packhouse_code, CAST(k AS INTEGER) AS shift_kind,
       CAST(CASE WHEN k = 1 THEN i - 3 ELSE i END AS INTEGER) AS position, checkpoint,
       CAST(hours AS DOUBLE) AS hours
FROM longf
WHERE (k = 0 AND i <= 3) OR (k = 1 AND i >= 4) OR k IS NULL OR k NOT IN (0, 1)
