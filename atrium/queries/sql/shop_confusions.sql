SELECT mall_id, shop_id AS true_shop_id, predicted AS shop_id, mistakes, true_visits,
       mistakes / true_visits AS share
FROM (
    SELECT mall_id, shop_id, predicted, count(*) AS mistakes,
           sum(count(*)) OVER (PARTITION BY shop_id)::BIGINT AS true_visits
    FROM voted_holdout GROUP BY mall_id, shop_id, predicted QUALIFY predicted <> shop_id
)
