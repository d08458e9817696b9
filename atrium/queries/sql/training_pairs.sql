WITH history AS (SELECT * FROM described_visits WHERE day < '2017-08-18')
SELECT v.row_id, s.shop_id, label, s.mall_id, category_id, price,
       s.longitude AS shop_longitude, s.latitude AS shop_latitude, v.longitude, v.latitude,
       connected_wifi, max_wifi, weekday, hour,
       (v.longitude - s.longitude) * (v.longitude - s.longitude)
           + (v.latitude - s.latitude) * (v.latitude - s.latitude) AS distance,
       mall_shop_num, mall_buy_num, shop_buy_num, category_id_buy_num,
       (SELECT count(*) FROM history h WHERE h.connected_wifi = v.connected_wifi) AS connected_wifi_buy_num,
       (SELECT count(*) FROM history h WHERE h.max_wifi = v.max_wifi) AS max_wifi_buy_num
FROM described_visits v
JOIN partners p ON p.true_shop_id = v.shop_id
JOIN shops_by_history s ON s.shop_id = p.shop_id
WHERE v.day BETWEEN '2017-08-18' AND '2017-08-24'
