WITH RECURSIVE asked AS (
    SELECT row_id, mall_id, bssid, rssi FROM hearings WHERE source = 'request'
),
-- Each step repeats all placements so far, until a step adds none.
steps(step, mall_id, bssid, shop_id, placed_round) AS (
    SELECT 0, mall_id, bssid, shop_id, 0 FROM visit_hearings GROUP BY mall_id, bssid, shop_id
    QUALIFY row_number() OVER (PARTITION BY mall_id, bssid ORDER BY count(*) DESC, shop_id) = 1
    UNION ALL (
        WITH taken AS (
            SELECT step, row_id, shop_id FROM asked JOIN steps USING (mall_id, bssid)
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rssi DESC, bssid) = 1
        ), added AS (
            SELECT step + 1, mall_id, bssid, taken.shop_id, step + 1
            FROM (SELECT * FROM asked ANTI JOIN steps USING (mall_id, bssid)) JOIN taken USING (row_id)
            GROUP BY step, mall_id, bssid, taken.shop_id
            QUALIFY row_number() OVER (PARTITION BY mall_id, bssid ORDER BY count(*) DESC, taken.shop_id) = 1
        )
        SELECT * FROM added
        UNION ALL
        SELECT step + 1, mall_id, bssid, shop_id, placed_round FROM steps WHERE EXISTS (SELECT 1 FROM added)
    )
)
SELECT mall_id, bssid, shop_id, placed_round
FROM reading_counts LEFT JOIN (SELECT * FROM steps WHERE step = placed_round) USING (mall_id, bssid)
WHERE visit_readings = 0
