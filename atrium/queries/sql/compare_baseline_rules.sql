WITH clues AS (
    SELECT row_id, mall_id, shop_id, day >= '2017-08-25' AS tested,
           unnest(['nearest', 'popular', 'strongest', 'connected']) AS rule,
           unnest([NULL, '', max_wifi, nullif(connected_wifi, '')]) AS clue
    FROM described_visits
), favourites AS (
    SELECT mall_id, rule, clue, shop_id FROM clues WHERE NOT tested GROUP BY mall_id, rule, clue, shop_id
    QUALIFY row_number() OVER (PARTITION BY mall_id, rule, clue ORDER BY count(*) DESC, shop_id) = 1
), answers AS (
    SELECT mall_id, rule, c.shop_id, if(rule = 'nearest', n.shop_id, f.shop_id) AS predicted
    FROM clues c JOIN nearest_to_visit n USING (row_id) LEFT JOIN favourites f USING (mall_id, rule, clue)
    WHERE tested
)
SELECT mall_id, rule, count(*) AS visits, count(predicted) AS answered,
       count(*) FILTER (predicted = shop_id) AS hits, hits / count(*) AS accuracy
FROM answers GROUP BY mall_id, rule
