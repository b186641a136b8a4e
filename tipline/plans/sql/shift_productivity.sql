SELECT h.shift_id, h.packhouse_code, h.shift_kind, h.business_date, h.checkpoint, h.crates, CAST(v.hours AS DOUBLE) AS hours,
       CASE WHEN v.hours > 0 THEN h.crates / CAST(v.hours AS DOUBLE) END AS crates_per_hour
FROM ({history}) h
JOIN (SELECT id, '10-00' AS checkpoint, running_hours_at_10 AS hours, 0 AS kind FROM shifts
      UNION ALL SELECT id, '14-00', running_hours_at_14, 0 FROM shifts
      UNION ALL SELECT id, '17-00', running_hours_at_17, 0 FROM shifts
      UNION ALL SELECT id, '21-00', running_hours_at_21, 1 FROM shifts
      UNION ALL SELECT id, '00-20', running_hours_at_0020, 1 FROM shifts
      UNION ALL SELECT id, '03-00', running_hours_at_03, 1 FROM shifts) v
  ON v.id = h.shift_id AND v.checkpoint = h.checkpoint
WHERE h.shift_kind IS NULL OR h.shift_kind NOT IN (0, 1) OR h.shift_kind = v.kind
