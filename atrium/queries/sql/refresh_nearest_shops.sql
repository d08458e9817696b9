WITH fresh AS (
    SELECT a.shop_id, b.shop_id AS neighbour_id,
           (a.longitude - b.longitude) * (a.longitude - b.longitude)
               + (a.latitude - b.latitude) * (a.latitude - b.latitude) AS distance,
           row_number() OVER (PARTITION BY a.shop_id ORDER BY distance, b.shop_id)::INT AS rn
    FROM merged_shops a JOIN merged_shops b USING (mall_id)
    WHERE a.shop_id <> b.shop_id QUALIFY rn <= 229
)
SELECT shop_id, neighbour_id, neighbours.rn AS old_rn, fresh.rn AS new_rn,
       CASE WHEN old_rn IS NULL THEN 'added' WHEN new_rn IS NULL THEN 'removed' ELSE 'reranked' END AS change
FROM neighbours FULL JOIN fresh USING (shop_id, neighbour_id)
WHERE old_rn IS DISTINCT FROM new_rn
