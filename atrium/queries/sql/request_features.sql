WITH history AS (SELECT * FROM described_visits WHERE day < '2017-08-18')
SELECT row_id, mall_id, connected_wifi, max_wifi, weekday, hour,
       (SELECT count(*) FROM history h WHERE h.connected_wifi = r.connected_wifi) AS connected_wifi_buy_num,
       (SELECT count(*) FROM history h WHERE h.max_wifi = r.max_wifi) AS max_wifi_buy_num
FROM described_requests r
