SELECT shop_id, bssid, count(*) AS heard, count(*) / c.visits AS heard_share,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, avg(rssi) AS mean_rssi,
       median(rssi::DOUBLE) AS median_rssi
FROM visit_hearings JOIN shop_classes c USING (shop_id)
GROUP BY shop_id, bssid, c.visits
