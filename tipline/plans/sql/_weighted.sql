-- shared: every bins row joined to its shift, type, packhouse, product, variety and commodity
SELECT b.id AS bin_id, b.shift_id, r.resource_code AS packhouse_code,
       st.day_night_or_custom AS shift_kind, b.tipped_date_time, b.rmt_product_id,
       c.commodity_code, c.equivalent_bins AS weight, s.start_date_time, s.end_date_time
FROM bins b
JOIN shifts s ON s.id = b.shift_id
JOIN shift_types st ON st.id = s.shift_type_id
JOIN resources r ON r.id = st.packhouse_resource_id
JOIN rmt_products rp ON rp.id = b.rmt_product_id
JOIN rmt_varieties rv ON rv.id = rp.rmt_variety_id
JOIN commodities c ON c.id = rv.commodity_id
