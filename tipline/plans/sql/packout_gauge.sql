SELECT production_run_id, line_code, percent_packed,
       CAST(CASE WHEN percent_packed IS NULL THEN NULL WHEN percent_packed < 0 THEN 0
                 WHEN percent_packed > 100 THEN 100 ELSE percent_packed END AS INTEGER) AS gauge
FROM ({line_status})
