WITH per AS (
  SELECT packhouse_code, CAST(isoyear(tipped_date_time) AS INTEGER) AS iso_year,
         CAST(weekofyear(tipped_date_time) AS INTEGER) AS iso_week, commodity_code,
         CAST(COUNT(*) AS BIGINT) AS bins, CAST(COALESCE(SUM(weight), 0) AS DOUBLE) AS crates
  FROM ({weighted}) WHERE tipped_date_time IS NOT NULL GROUP BY ALL),
tot AS (SELECT packhouse_code, iso_year, iso_week, SUM(crates) AS total FROM per GROUP BY ALL)
SELECT per.*, CASE WHEN tot.total = 0 THEN NULL ELSE per.crates / tot.total END AS share
FROM per JOIN tot USING (packhouse_code, iso_year, iso_week)
