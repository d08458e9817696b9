WITH RECURSIVE dominant AS (
    SELECT mall_id, max_wifi, shop_id FROM described_visits GROUP BY ALL HAVING count(*) >= 3
), links AS (
    SELECT DISTINCT a.shop_id, b.shop_id AS other FROM dominant a JOIN dominant b USING (mall_id, max_wifi)
), reached(mall_id, shop_id, other) AS (
    SELECT mall_id, shop_id, shop_id FROM valid_shops
    UNION
    SELECT r.mall_id, r.shop_id, links.other FROM reached r JOIN links ON links.shop_id = r.other
)
SELECT shop_id, mall_id, min(other) AS zone_id, count(*) AS zone_size FROM reached GROUP BY shop_id, mall_id
