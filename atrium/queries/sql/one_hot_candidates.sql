WITH shop_values AS (
    SELECT shop_id, mall_id, unnest(['category_id', 'mall_id', 'shop_id']) AS feature,
           unnest([category_id, mall_id, shop_id]) AS value
    FROM valid_shops
), slots AS (
    SELECT feature, value, row_number() OVER (
        ORDER BY list_position(['connected_wifi', 'max_wifi1', 'max_wifi2', 'max_wifi3', 'max_wifi4',
                                'weekday', 'hour', 'category_id', 'mall_id', 'shop_id'], feature),
                 value NULLS LAST
    ) - 1 AS slot
    FROM (
        SELECT feature, value FROM visit_values
        UNION SELECT feature, value FROM request_values
        UNION SELECT feature, value FROM shop_values
    )
), of_request AS (
    SELECT row_id, string_agg(slot, ',' ORDER BY slot) AS ones
    FROM request_values JOIN slots USING (feature, value) GROUP BY row_id
), of_shop AS (
    SELECT shop_id, mall_id, string_agg(slot, ',' ORDER BY slot) AS ones
    FROM shop_values v JOIN slots s ON s.feature = v.feature AND s.value IS NOT DISTINCT FROM v.value
    GROUP BY shop_id, mall_id
)
SELECT row_id, shop_id, (SELECT count(*) FROM slots) AS width, of_request.ones || ',' || of_shop.ones AS ones
FROM valid_requests JOIN of_request USING (row_id) JOIN of_shop USING (mall_id)
