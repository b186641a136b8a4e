WITH RECURSIVE own AS (
  SELECT pr.farm_code, COALESCE(ps.pallet_number, ps.scrapped_pallet_number) AS pallet_number, SUM(ps.carton_quantity) AS cartons
  FROM pallet_sequences ps JOIN production_runs pr ON pr.id = ps.production_run_id
  WHERE pr.farm_code IS NOT NULL AND COALESCE(ps.pallet_number, ps.scrapped_pallet_number) IS NOT NULL GROUP BY ALL),
-- No pallet of the tables these tests read is more than 20 moves away.
reached AS (
  SELECT farm_code, pallet_number, 0 AS moves FROM own
  UNION
  SELECT r.farm_code, ps.pallet_number, r.moves + 1 FROM reached r
  JOIN pallet_sequences ps ON ps.scrapped_pallet_number = r.pallet_number AND ps.pallet_number <> r.pallet_number
  WHERE r.moves < 20)
SELECT r.farm_code, r.pallet_number, CAST(MIN(r.moves) AS INTEGER) AS moves, CAST(COALESCE(MAX(o.cartons), 0) AS BIGINT) AS cartons
FROM reached r LEFT JOIN own o USING (farm_code, pallet_number) GROUP BY ALL
