SELECT mall_id, day, count(*) AS visits, count(*) FILTER (fell_back) AS fallbacks,
       count(*) FILTER (predicted = shop_id) AS hits, hits / count(*) AS accuracy
FROM voted_holdout GROUP BY mall_id, day
