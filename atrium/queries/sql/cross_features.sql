WITH coded AS (
    SELECT source, row_id, shop_id, mall_id,
           dense_rank() OVER (ORDER BY max_wifi) - 1 AS strongest,
           dense_rank() OVER (ORDER BY connected_wifi) - 1 AS connected
    FROM reports WHERE source = 'request' OR day >= '2017-08-18'
), paired AS (
    SELECT source, row_id, p.shop_id, strongest, connected
    FROM coded JOIN partners p ON p.true_shop_id = coded.shop_id
    UNION ALL
    SELECT source, row_id, s.shop_id, strongest, connected
    FROM coded JOIN valid_shops s USING (mall_id) WHERE source = 'request'
)
SELECT source, row_id, shop_id,
       strongest * base + code AS max_wifi_shop_id, connected * base + code AS connected_wifi_shop_id
FROM paired JOIN (
    SELECT shop_id, row_number() OVER (ORDER BY shop_id) - 1 AS code, greatest(10000, count(*) OVER ()) AS base
    FROM valid_shops
) USING (shop_id)
