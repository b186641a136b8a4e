WITH a AS ({active_shifts})
SELECT packhouse_code, CAST(COUNT(DISTINCT COALESCE(CAST(shift_kind AS VARCHAR), 'null')) AS BIGINT) AS kinds,
       CAST(MAX(shift_kind) AS INTEGER) AS shown_kind
FROM a GROUP BY packhouse_code HAVING COUNT(DISTINCT COALESCE(CAST(shift_kind AS VARCHAR), 'null')) >= 2
