CAST(CASE WHEN st.cartons_weight IS NULL OR COALESCE(st.bins_tipped_weight, 1) = 0 THEN NULL
     ELSE (SELECT CASE WHEN abs(q) < 1000 THEN q END
           FROM (SELECT sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * NULLIF(abs(b), 0))) AS q
                 FROM (SELECT CAST(round(st.cartons_weight * 100) AS HUGEINT) * 100 AS a,
                              CAST(round(COALESCE(st.bins_tipped_weight, 1) * 100) AS HUGEINT) AS b)))
END AS INTEGER)
