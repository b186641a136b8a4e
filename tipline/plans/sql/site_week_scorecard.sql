WITH d AS (SELECT packhouse_code, isoyear(business_date) AS y, weekofyear(business_date) AS w, SUM(bins) AS bins, SUM(crates) AS crates
           FROM ({daily_site_crates}) GROUP BY ALL),
e AS (SELECT packhouse_code, isoyear(business_date) AS y, weekofyear(business_date) AS w, COUNT(*) AS ended,
             COUNT(*) FILTER (short <= 0) AS met FROM ({ends}) GROUP BY ALL),
q AS (SELECT packhouse_code, iso_year AS y, iso_week AS w, pallets_packed, percent_rejected FROM ({weekly_quality_history})),
k AS (SELECT packhouse_code, y, w FROM d UNION SELECT packhouse_code, y, w FROM q)
SELECT k.packhouse_code, CAST(k.y AS INTEGER) AS iso_year, CAST(k.w AS INTEGER) AS iso_week, CAST(d.bins AS BIGINT) AS bins, d.crates,
       e.ended AS shifts_ended, e.met AS shifts_met, q.pallets_packed, q.percent_rejected
FROM k LEFT JOIN d USING (packhouse_code, y, w) LEFT JOIN e USING (packhouse_code, y, w) LEFT JOIN q USING (packhouse_code, y, w)
