WITH tp AS ({shift_throughput}),
clock AS (SELECT CASE WHEN m BETWEEN 301 AND 600 THEN '10-00' WHEN m BETWEEN 601 AND 840 THEN '14-00'
                      WHEN m BETWEEN 841 AND 1020 THEN '17-00' WHEN m BETWEEN 1021 AND 1260 THEN '21-00'
                      WHEN m BETWEEN 1261 AND 1439 OR m BETWEEN 0 AND 20 THEN '00-20' ELSE '03-00' END AS label,
                 CASE WHEN hour({as_of}) BETWEEN 7 AND 17 THEN 'day' ELSE 'night' END AS period
          FROM (SELECT hour({as_of}) * 60 + minute({as_of}) AS m)),
flag AS (SELECT label, (label IN ('10-00', '14-00', '17-00')) = (period = 'day') AS in_period FROM clock)
SELECT tp.packhouse_code, tp.shift_kind, flag.label AS checkpoint, flag.in_period,
       CAST(COALESCE(MAX(CASE WHEN flag.in_period AND tp.checkpoint = flag.label THEN tp.crates END), 0.0) AS DOUBLE) AS crates,
       CAST(COALESCE(MAX(CASE WHEN flag.in_period AND tp.checkpoint = flag.label THEN tp.short END), 0.0) AS DOUBLE) AS short
FROM tp CROSS JOIN flag
GROUP BY tp.packhouse_code, tp.shift_kind, flag.label, flag.in_period
