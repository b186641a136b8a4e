WITH w AS (
  SELECT DISTINCT b.id, b.shift_id, r.resource_code AS packhouse_code, b.recorded_at
  FROM bins b JOIN shifts s ON s.id = b.shift_id JOIN shift_types st ON st.id = s.shift_type_id
  JOIN resources r ON r.id = st.packhouse_resource_id
  WHERE {as_of} BETWEEN s.start_date_time AND s.end_date_time
    AND b.tipped_date_time IS NULL AND b.recorded_at <= {as_of})
SELECT packhouse_code, shift_id, CAST(COUNT(*) AS BIGINT) AS waiting, MIN(recorded_at) AS oldest
FROM w GROUP BY ALL
