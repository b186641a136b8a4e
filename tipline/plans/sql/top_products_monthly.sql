WITH per AS (
  SELECT packhouse_code, CAST(date_trunc('month', CAST(tipped_date_time - INTERVAL 7 HOUR AS DATE)) AS DATE) AS month,
         rmt_product_id, COUNT(*) AS bins, CAST(COALESCE(SUM(weight), 0) AS DOUBLE) AS crates
  FROM ({weighted}) WHERE tipped_date_time IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT a.packhouse_code, a.month, a.rmt_product_id, a.bins, a.crates,
         1 + (SELECT COUNT(*) FROM per b WHERE b.packhouse_code = a.packhouse_code AND b.month = a.month
              AND (b.crates > a.crates OR (b.crates = a.crates AND (b.bins > a.bins
                   OR (b.bins = a.bins AND b.rmt_product_id < a.rmt_product_id))))) AS rank
  FROM per a)
SELECT packhouse_code, month, CAST(rank AS INTEGER) AS rank, rmt_product_id, CAST(bins AS BIGINT) AS bins, crates
FROM ranked WHERE rank <= 10
