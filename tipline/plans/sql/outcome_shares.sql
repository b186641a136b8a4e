WITH q AS ({weekly_quality}),
o AS (SELECT packhouse_code, 'Passed' AS outcome, passed AS n, passed + rejected + not_inspected AS t FROM q
      UNION ALL SELECT packhouse_code, 'Rejected', rejected, passed + rejected + not_inspected FROM q
      UNION ALL SELECT packhouse_code, 'Not Inspected', not_inspected, passed + rejected + not_inspected FROM q)
SELECT packhouse_code, outcome, CAST(n AS BIGINT) AS count,
       CASE WHEN t = 0 THEN NULL ELSE CAST(n AS DOUBLE) / CAST(t AS DOUBLE) END AS share
FROM o
