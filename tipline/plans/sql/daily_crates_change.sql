WITH d AS ({daily}),
x AS (SELECT a.packhouse_code, a.business_date, a.crates,
             (SELECT b.crates FROM d b WHERE b.packhouse_code = a.packhouse_code AND b.business_date < a.business_date
              ORDER BY b.business_date DESC LIMIT 1) AS previous
      FROM d a)
SELECT packhouse_code, business_date, crates, previous, {change_crates} FROM x
