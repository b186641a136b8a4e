WITH booked AS (
  SELECT r.resource_code AS packhouse_code, CAST(b.tipped_date_time - INTERVAL 7 HOUR AS DATE) AS business_date, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM bins) b JOIN shifts s ON s.id = b.shift_id JOIN shift_types st ON st.id = s.shift_type_id
  JOIN resources r ON r.id = st.packhouse_resource_id WHERE b.tipped_date_time IS NOT NULL GROUP BY ALL),
g AS (SELECT g.*, t0 - 25200000000 AS a, t - 25200000000 AS z, r.resource_code AS packhouse_code
      FROM ({growth}) g JOIN resources r ON r.id = g.packhouse_resource_id WHERE grown <> 0 AND total = 'bins'),
counted AS (
  SELECT packhouse_code, CAST(make_timestamp(u.day) AS DATE) AS business_date,
         SUM(CASE WHEN z = a THEN grown ELSE grown * (LEAST(z, u.day + 86400000000) - GREATEST(a, u.day)) / CAST(z - a AS DOUBLE) END) AS n
  FROM g CROSS JOIN LATERAL (SELECT UNNEST(range(a - a % 86400000000, z + 1, 86400000000)) AS day) u GROUP BY ALL)
SELECT packhouse_code, business_date, COALESCE(b.n, 0) AS booked, CAST(COALESCE(c.n, 0) AS DOUBLE) AS counted,
       CASE WHEN b.n > 0 THEN COALESCE(c.n, 0) / CAST(b.n AS DOUBLE) END AS ratio
FROM booked b FULL JOIN counted c USING (packhouse_code, business_date) WHERE COALESCE(b.n, 0) <> 0 OR COALESCE(c.n, 0) <> 0
