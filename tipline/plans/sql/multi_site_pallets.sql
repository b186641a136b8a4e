WITH c AS ({contents}), f AS ({first_sequence_per_pallet})
SELECT c.pallet_key, CAST(COUNT(DISTINCT c.packhouse_code) AS BIGINT) AS sites,
       CAST(COUNT(*) AS BIGINT) AS sequences, f.packhouse_code AS assigned_site
FROM c JOIN f USING (pallet_key)
GROUP BY c.pallet_key, f.packhouse_code HAVING COUNT(DISTINCT c.packhouse_code) >= 2
