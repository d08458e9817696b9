SELECT user_id, mall_id, min(time_stamp) AS started, max(time_stamp) AS ended,
       count(*) AS visits, count(DISTINCT shop_id) AS shops
FROM (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY user_id, mall_id ORDER BY ts) AS stay
    FROM (
        SELECT *, try_strptime(time_stamp, '%Y-%m-%d %H:%M') AS ts,
               date_diff('minute', lag(ts) OVER (PARTITION BY user_id, mall_id ORDER BY ts), ts) AS pause
        FROM valid_visits WHERE user_id IS NOT NULL
    )
)
GROUP BY user_id, mall_id, stay
