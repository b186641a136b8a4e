WITH h AS ({weekly_quality_history}),
x AS (SELECT a.packhouse_code, a.iso_year, a.iso_week, a.percent_rejected AS value,
             (SELECT b.percent_rejected FROM h b WHERE b.packhouse_code = a.packhouse_code
                AND (b.iso_year < a.iso_year OR (b.iso_year = a.iso_year AND b.iso_week < a.iso_week))
              ORDER BY b.iso_year DESC, b.iso_week DESC LIMIT 1) AS previous
      FROM h a)
SELECT packhouse_code, iso_year, iso_week, value, previous, {change_value} FROM x
