SELECT packhouse_code, CAST(COUNT(*) AS BIGINT) AS pallets,
       CAST(COUNT(*) FILTER (WHERE passed + rejected + not_inspected = 0) AS BIGINT) AS no_bucket,
       CAST(COUNT(*) FILTER (WHERE passed + rejected + not_inspected = 2) AS BIGINT) AS two_buckets
FROM ({counted}) GROUP BY packhouse_code
