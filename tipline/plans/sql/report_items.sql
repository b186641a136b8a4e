WITH m AS ({line_monthly_packout})
SELECT line_code, month, 1 AS position, 'Runs' AS label, CAST(runs AS VARCHAR) AS value FROM m
UNION ALL SELECT line_code, month, 2, 'Tipped Kg', CAST(CAST(tipped_kg AS DECIMAL(38, 2)) AS VARCHAR) FROM m
UNION ALL SELECT line_code, month, 3, 'Packed Kg', CAST(CAST(packed_kg AS DECIMAL(38, 2)) AS VARCHAR) FROM m
UNION ALL SELECT line_code, month, 4, '% Packed', CAST(CAST(percent_packed AS DECIMAL(38, 2)) AS VARCHAR) FROM m
