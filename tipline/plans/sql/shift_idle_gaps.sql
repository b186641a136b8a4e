WITH t AS (SELECT DISTINCT shift_id, tipped_date_time AS ts FROM bins WHERE tipped_date_time IS NOT NULL),
g AS (SELECT shift_id, ts, LEAD(ts) OVER (PARTITION BY shift_id ORDER BY ts) AS nxt FROM t),
best AS (SELECT DISTINCT ON (shift_id) shift_id, epoch_us(nxt) - epoch_us(ts) AS gap_us, ts AS gap_start
         FROM g WHERE nxt IS NOT NULL ORDER BY shift_id, epoch_us(nxt) - epoch_us(ts) DESC, ts)
SELECT b.shift_id, CAST(c.n AS BIGINT) AS tips, b.gap_us / 60000000.0 AS max_gap_minutes, b.gap_start
FROM best b JOIN (SELECT shift_id, COUNT(*) AS n FROM t GROUP BY shift_id) c USING (shift_id)
