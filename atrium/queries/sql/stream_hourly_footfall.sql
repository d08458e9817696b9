SELECT mall_id, left(time_stamp, 13) || ':00' AS hour_start, count(*) AS visits,
       count(DISTINCT user_id) AS users, count(*) FILTER (connected_wifi <> '') AS connected_visits
FROM described_visits GROUP BY mall_id, hour_start
