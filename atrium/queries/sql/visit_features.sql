SELECT user_id, shop_id, mall_id, try_strptime(time_stamp, '%Y-%m-%d %H:%M') AS ts, weekday, hour,
       connected_wifi, max_wifi, max_wifi1, max_wifi2, max_wifi3, max_wifi4
FROM described_visits
