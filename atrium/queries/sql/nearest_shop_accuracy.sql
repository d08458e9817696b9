SELECT mall_id, count(*) AS visits, count(*) FILTER (n.shop_id = v.shop_id) AS hits,
       hits / count(*) AS accuracy, (count(*) - hits) / count(*) AS error_rate
FROM valid_visits v JOIN nearest_to_visit n USING (row_id)
WHERE time_stamp >= '2017-08-25' GROUP BY mall_id
