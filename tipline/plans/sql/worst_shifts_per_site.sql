WITH e AS ({ends}),
r AS (SELECT a.*, (SELECT COUNT(*) FROM e b WHERE b.packhouse_code = a.packhouse_code
                   AND (b.short > a.short OR (b.short = a.short AND b.shift_id < a.shift_id))) + 1 AS rk FROM e a)
SELECT packhouse_code, CAST(rk AS INTEGER) AS rank, shift_id, business_date, shift_kind, crates, short
FROM r WHERE rk <= 5
