WITH slots AS (
    SELECT mall_id, bssid, row_number() OVER (PARTITION BY mall_id ORDER BY bssid) - 1 AS slot
    FROM reading_counts WHERE readings >= 20
)
SELECT source, row_id, r.mall_id, label,
       (SELECT count(*) FROM slots WHERE slots.mall_id = r.mall_id)::INT AS width,
       coalesce(cells, '') AS cells
FROM reports r LEFT JOIN shop_classes USING (shop_id) LEFT JOIN (
    SELECT source, row_id, string_agg(slot || ':' || rssi, ',' ORDER BY slot) AS cells
    FROM hearings JOIN slots USING (mall_id, bssid) GROUP BY source, row_id
) USING (source, row_id)
