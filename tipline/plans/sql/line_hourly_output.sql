WITH g AS (SELECT * FROM ({growth}) WHERE grown <> 0),
h AS (
  SELECT line_code, total, u.hour, CASE WHEN t = t0 THEN grown
         ELSE grown * (LEAST(t, u.hour + 3600000000) - GREATEST(t0, u.hour)) / CAST(t - t0 AS DOUBLE) END AS part
  FROM g CROSS JOIN LATERAL (SELECT UNNEST(range(t0 - t0 % 3600000000, t + 1, 3600000000)) AS hour) u)
SELECT line_code, make_timestamp(hour) AS hour_start, COALESCE(SUM(part) FILTER (total = 'bins'), 0.0) AS bins,
       COALESCE(SUM(part) FILTER (total = 'cartons'), 0.0) AS cartons, COALESCE(SUM(part) FILTER (total = 'pallets'), 0.0) AS pallets
FROM h WHERE part <> 0 GROUP BY ALL
