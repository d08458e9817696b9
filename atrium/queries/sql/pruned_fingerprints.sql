SELECT source, row_id, mall_id, shop_id, bssid, rssi
FROM reports LEFT JOIN (
    SELECT source, row_id, bssid, rssi
    FROM hearings JOIN reading_counts USING (mall_id, bssid) WHERE readings >= 20
) USING (source, row_id)
