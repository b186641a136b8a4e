WITH held AS (
  SELECT r.production_run_id, pr.line_code, r.production_run_status AS status, r.production_run_stage AS stage,
         epoch_us(r.read_at) - 25200000000 AS a,
         epoch_us(LEAD(r.read_at) OVER (PARTITION BY r.production_run_id ORDER BY r.read_at, r.id)) - 25200000000 AS z
  FROM production_run_readings r JOIN production_runs pr ON pr.id = r.production_run_id),
parts AS (
  SELECT production_run_id, line_code, status, u.day, GREATEST(a, u.day) AS a, LEAST(z, u.day + 86400000000) AS z
  FROM held CROSS JOIN LATERAL (SELECT UNNEST(range(a - a % 86400000000, z, 86400000000)) AS day) u
  WHERE z > a AND status IN ('active', 'reconfiguring') AND stage IN ('bintipping_only', 'bintipping_plus', 'carton_labeling_plus')),
cuts AS (SELECT line_code, day, a AS t FROM parts UNION SELECT line_code, day, z FROM parts),
steps AS (SELECT *, LEAD(t) OVER (PARTITION BY line_code, day ORDER BY t) AS until FROM cuts),
judged AS (
  SELECT s.line_code, s.day, s.t, s.until - s.t AS length, MAX(CASE WHEN p.status = 'active' THEN 1 ELSE 0 END) AS active
  FROM steps s JOIN parts p ON p.line_code IS NOT DISTINCT FROM s.line_code AND p.day = s.day AND p.a <= s.t AND p.z >= s.until
  GROUP BY ALL)
SELECT j.line_code, CAST(make_timestamp(j.day) AS DATE) AS business_date, SUM(length) / 3600000000.0 AS running_hours,
       COALESCE(SUM(length) FILTER (active = 0), 0) / 3600000000.0 AS reconfiguring_hours,
       (SELECT COUNT(DISTINCT production_run_id) FROM parts p WHERE p.line_code IS NOT DISTINCT FROM j.line_code AND p.day = j.day) AS runs
FROM judged j GROUP BY j.line_code, j.day
