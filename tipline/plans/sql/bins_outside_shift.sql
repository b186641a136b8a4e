SELECT DISTINCT b.id AS bin_id, b.shift_id, b.tipped_date_time, s.start_date_time, s.end_date_time,
       CAST(CASE WHEN b.tipped_date_time < s.start_date_time
                 THEN -((epoch_us(s.start_date_time) - epoch_us(b.tipped_date_time)) // 60000000)
                 ELSE (epoch_us(b.tipped_date_time) - epoch_us(s.end_date_time)) // 60000000 END AS BIGINT) AS minutes_outside
FROM bins b JOIN shifts s ON s.id = b.shift_id
WHERE b.tipped_date_time IS NOT NULL
  AND (b.tipped_date_time < s.start_date_time OR (s.end_date_time IS NOT NULL AND b.tipped_date_time > s.end_date_time))
