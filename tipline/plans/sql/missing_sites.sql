SELECT DISTINCT code AS packhouse_code FROM {sites_values} AS v(code)
WHERE code NOT IN (SELECT w.packhouse_code FROM ({weighted}) w
                   WHERE {as_of} BETWEEN w.start_date_time AND w.end_date_time)
