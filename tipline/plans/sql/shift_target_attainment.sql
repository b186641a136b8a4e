SELECT packhouse_code, CAST(date_trunc('month', business_date) AS DATE) AS month, shift_kind,
       CAST(COUNT(*) AS BIGINT) AS shifts, CAST(COUNT(*) FILTER (WHERE short <= 0) AS BIGINT) AS met,
       CAST(COUNT(*) FILTER (WHERE short <= 0) AS DOUBLE) / COUNT(*) AS share
FROM ({ends}) GROUP BY ALL
