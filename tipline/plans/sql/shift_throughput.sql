WITH cps AS ({schedule}),
p AS (SELECT {as_of} AS as_of,
             CASE WHEN hour({as_of}) BETWEEN 7 AND 17 THEN 'day' ELSE 'night' END AS period,
             CAST({as_of} - INTERVAL 7 HOUR AS DATE) AS d),
cur AS (SELECT c.position, c.checkpoint, c.target,
               CAST(p.d AS TIMESTAMP) + c.mins * INTERVAL 1 MINUTE AS cutoff
        FROM cps c JOIN p ON c.period = p.period),
wb AS (SELECT w.* FROM ({weighted}) w, p
       WHERE p.as_of BETWEEN w.start_date_time AND w.end_date_time
         AND w.packhouse_code IN {sites_in}),
agg AS (SELECT wb.packhouse_code, wb.shift_kind, cur.position, cur.checkpoint, cur.target,
               SUM(wb.weight * CASE WHEN wb.tipped_date_time <= cur.cutoff THEN 1 ELSE 0 END) AS crates
        FROM wb CROSS JOIN cur GROUP BY ALL)
SELECT packhouse_code, CAST(shift_kind AS INTEGER) AS shift_kind, CAST(position AS INTEGER) AS position,
       checkpoint, COALESCE(CAST(crates AS DOUBLE), 0.0) AS crates,
       COALESCE(CAST(target - crates AS DOUBLE), 0.0) AS short
FROM agg
UNION ALL
SELECT s.code, CAST(NULL AS INTEGER), CAST(d.position AS INTEGER), d.checkpoint, 0.0, 0.0
FROM (SELECT DISTINCT code FROM {sites_values} AS v(code)) s
CROSS JOIN (SELECT position, checkpoint FROM cps WHERE period = 'day') d
WHERE s.code NOT IN (SELECT packhouse_code FROM wb)
