-- shared: growth of a run's totals between two points in time (epoch microseconds), corrected downwards by later readings
WITH read AS (
  SELECT r.production_run_id, r.read_at, r.id, v.total, v.value, pr.created_at, pr.line_code, pr.packhouse_resource_id
  FROM production_run_readings r JOIN production_runs pr ON pr.id = r.production_run_id
  CROSS JOIN LATERAL (SELECT 'bins' AS total, r.bins_tipped AS value UNION ALL SELECT 'cartons', r.cartons_printed
                      UNION ALL SELECT 'pallets', r.pallets_completed) v WHERE v.value IS NOT NULL),
low AS (SELECT a.*, (SELECT MIN(b.value) FROM read b WHERE b.production_run_id = a.production_run_id AND b.total = a.total
                       AND (b.read_at, b.id) >= (a.read_at, a.id)) AS lowest FROM read a),
points AS (
  SELECT production_run_id, line_code, packhouse_resource_id, total, epoch_us(read_at) AS t, lowest AS value, id, 1 AS n FROM low
  UNION ALL SELECT production_run_id, line_code, packhouse_resource_id, total, MIN(LEAST(epoch_us(read_at), epoch_us(created_at))), 0, 0, 0
  FROM low GROUP BY ALL)
SELECT *, LAG(t) OVER w AS t0, value - LAG(value) OVER w AS grown FROM points
WINDOW w AS (PARTITION BY production_run_id, total ORDER BY n, t, id)
