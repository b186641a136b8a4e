WITH latest AS (SELECT DISTINCT ON (pallet_number, changed_at) * FROM pallet_changes ORDER BY pallet_number, changed_at, id DESC),
numbered AS (
  SELECT *, (build_status, qc_result_status, ppecb_inspection_id, carton_quantity) AS state,
         ROW_NUMBER() OVER (PARTITION BY pallet_number ORDER BY changed_at) AS n FROM latest),
islands AS (
  SELECT a.*, SUM(CASE WHEN b.n IS NOT NULL THEN 0 ELSE 1 END) OVER (PARTITION BY a.pallet_number ORDER BY a.n) AS island
  FROM numbered a LEFT JOIN numbered b
    ON b.pallet_number = a.pallet_number AND b.n = a.n - 1
   AND b.build_status IS NOT DISTINCT FROM a.build_status AND b.qc_result_status IS NOT DISTINCT FROM a.qc_result_status
   AND b.ppecb_inspection_id IS NOT DISTINCT FROM a.ppecb_inspection_id AND b.carton_quantity IS NOT DISTINCT FROM a.carton_quantity),
periods AS (
  SELECT pallet_number, island, MIN(changed_at) AS valid_from, ANY_VALUE(build_status) AS build_status,
         ANY_VALUE(qc_result_status) AS qc_result_status, ANY_VALUE(ppecb_inspection_id) AS ppecb_inspection_id,
         ANY_VALUE(carton_quantity) AS carton_quantity
  FROM islands GROUP BY ALL)
SELECT p.pallet_number, p.valid_from, q.valid_from AS valid_to, p.build_status, p.qc_result_status,
       p.ppecb_inspection_id, p.carton_quantity
FROM periods p LEFT JOIN periods q ON q.pallet_number = p.pallet_number AND q.island = p.island + 1
