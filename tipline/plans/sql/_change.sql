CASE WHEN {prev} IS NULL OR {prev} = 0 OR {cur} IS NULL OR trunc({prev}) = 0 THEN NULL
     ELSE CAST(abs(floor(CAST((trunc({cur}) - trunc({prev})) * 200 * sign(trunc({prev})) + abs(trunc({prev})) AS DOUBLE)
                         / CAST(2 * abs(trunc({prev})) AS DOUBLE))) AS INTEGER) END AS percent,
CASE WHEN {prev} IS NULL OR {prev} = 0 OR {cur} IS NULL THEN NULL
     WHEN trunc({cur}) > trunc({prev}) THEN 'up' ELSE 'down' END AS direction
