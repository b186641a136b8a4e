SELECT s.id AS shift_id, r.resource_code AS packhouse_code, st.day_night_or_custom AS shift_kind,
       s.start_date_time, s.end_date_time
FROM shifts s JOIN shift_types st ON st.id = s.shift_type_id JOIN resources r ON r.id = st.packhouse_resource_id
WHERE s.start_date_time <= {as_of} AND {as_of} <= s.end_date_time
