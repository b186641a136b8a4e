SELECT DISTINCT ON (pallet_key) pallet_key, sequence_id, pallet_sequence_number, packhouse_code
FROM ({contents}) c
ORDER BY pallet_key, pallet_sequence_number ASC NULLS LAST, sequence_id
