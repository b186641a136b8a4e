-- shared: shift_checkpoint_history
WITH cps AS ({schedule}),
wb AS (SELECT *, CAST(make_timestamp((epoch_us(start_date_time)
                 + epoch_us(COALESCE(end_date_time, start_date_time + INTERVAL 8 HOUR))) // 2) - INTERVAL 7 HOUR AS DATE) AS d
       FROM ({weighted}) WHERE start_date_time IS NOT NULL),
agg AS (SELECT wb.shift_id, wb.packhouse_code, wb.shift_kind, wb.d, cps.checkpoint, cps.target,
               SUM(wb.weight * CASE WHEN wb.tipped_date_time <= CAST(wb.d AS TIMESTAMP) + cps.mins * INTERVAL 1 MINUTE THEN 1 ELSE 0 END) AS crates
        FROM wb CROSS JOIN cps GROUP BY ALL)
SELECT shift_id, packhouse_code, CAST(shift_kind AS INTEGER) AS shift_kind, d AS business_date, checkpoint,
       COALESCE(CAST(crates AS DOUBLE), 0.0) AS crates, COALESCE(CAST(target - crates AS DOUBLE), 0.0) AS short
FROM agg
