SELECT bin_id, shift_id, packhouse_code, CAST(shift_kind AS INTEGER) AS shift_kind, tipped_date_time,
       CAST(weight AS DECIMAL(12,4)) AS weight
FROM ({weighted})
