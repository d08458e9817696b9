WITH signatures AS (
    SELECT mall_id, shop_id, list(bssid) AS signature
    FROM (
        SELECT c.mall_id, shop_id, bssid FROM visit_hearings JOIN shop_classes c USING (shop_id)
        GROUP BY c.mall_id, shop_id, bssid, c.visits HAVING 4 * count(*) >= c.visits
    ) GROUP BY mall_id, shop_id
)
SELECT mall_id, a.shop_id, b.shop_id AS other_shop_id,
       len(list_intersect(a.signature, b.signature)) AS shared_aps,
       len(list_distinct(a.signature || b.signature)) AS union_aps,
       shared_aps / union_aps AS similarity
FROM signatures a JOIN signatures b USING (mall_id)
WHERE a.shop_id < b.shop_id AND 2 * shared_aps >= union_aps
