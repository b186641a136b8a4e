WITH s AS (SELECT sh.id, r.resource_code AS packhouse_code, st.day_night_or_custom AS k,
                  sh.start_date_time AS s0, sh.end_date_time AS s1
           FROM shifts sh JOIN shift_types st ON st.id = sh.shift_type_id
           JOIN resources r ON r.id = st.packhouse_resource_id
           WHERE sh.start_date_time IS NOT NULL AND sh.end_date_time IS NOT NULL)
SELECT a.packhouse_code, a.id AS shift_a, b.id AS shift_b, CAST(a.k AS INTEGER) AS kind_a,
       CAST(b.k AS INTEGER) AS kind_b,
       CAST(trunc((epoch_us(least(a.s1, b.s1)) - epoch_us(greatest(a.s0, b.s0))) / 60000000.0) AS BIGINT) AS overlap_minutes
FROM s a JOIN s b ON a.packhouse_code = b.packhouse_code AND a.id < b.id
WHERE a.s0 <= b.s1 AND b.s0 <= a.s1
