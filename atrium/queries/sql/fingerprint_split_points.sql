WITH measured AS (
    SELECT mall_id, 'ap' AS kind, bssid AS feature, shop_id, rssi::DOUBLE AS value
    FROM visit_hearings JOIN reading_counts USING (mall_id, bssid) WHERE readings >= 20
    UNION ALL SELECT mall_id, 'position', 'longitude', shop_id, longitude FROM valid_visits
    UNION ALL SELECT mall_id, 'position', 'latitude', shop_id, latitude FROM valid_visits
), by_shop AS (
    SELECT mall_id, kind, feature, value AS threshold, visits,
           sum(coalesce(n, 0)) OVER (PARTITION BY mall_id, kind, feature, shop_id ORDER BY value) AS at_most,
           sum(coalesce(n, 0)) OVER (PARTITION BY mall_id, kind, feature, shop_id) AS hearing
    FROM (SELECT DISTINCT mall_id, kind, feature, value FROM measured)
    JOIN shop_classes USING (mall_id)
    LEFT JOIN (SELECT *, count(*) AS n FROM measured GROUP BY ALL) USING (mall_id, kind, feature, shop_id, value)
), splits AS (
    SELECT mall_id, kind, feature, sum(hearing)::BIGINT AS heard, threshold, unheard_left,
           sum(on_left)::BIGINT AS left_visits,
           1 - (sum(on_left * on_left) / sum(on_left)
                + sum((visits - on_left) * (visits - on_left)) / sum(visits - on_left)) / sum(visits) AS impurity
    FROM (
        SELECT *, at_most + if(unheard_left, visits - hearing, 0) AS on_left
        FROM by_shop, (VALUES (false), (true)) AS sides(unheard_left)
    )
    GROUP BY mall_id, kind, feature, threshold, unheard_left
    HAVING left_visits < sum(visits) AND (heard < sum(visits) OR NOT unheard_left)
)
SELECT * FROM splits
QUALIFY row_number() OVER (PARTITION BY mall_id, kind, feature ORDER BY impurity, threshold, unheard_left) = 1
