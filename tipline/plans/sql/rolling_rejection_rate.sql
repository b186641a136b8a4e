WITH h AS (SELECT *, CAST(date_diff('day', DATE '1970-01-05',
                 CAST(strptime(CAST(iso_year AS VARCHAR) || '-' || CAST(iso_week AS VARCHAR) || '-1', '%G-%V-%u') AS DATE)) / 7 AS BIGINT) AS wk
           FROM ({weekly_quality_history})),
s AS (SELECT a.packhouse_code, a.iso_year, a.iso_week, SUM(b.passed) AS p, SUM(b.rejected) AS r, SUM(b.not_inspected) AS n
      FROM h a JOIN h b ON a.packhouse_code = b.packhouse_code AND b.wk BETWEEN a.wk - 3 AND a.wk
      GROUP BY ALL)
SELECT packhouse_code, iso_year, iso_week, CAST(p AS BIGINT) AS passed_4w, CAST(r AS BIGINT) AS rejected_4w,
       CAST(n AS BIGINT) AS not_inspected_4w,
       CAST(CASE WHEN p + r + n > 0 THEN (200 * r + p + r + n) // (2 * (p + r + n)) END AS INTEGER) AS percent_4w
FROM s
