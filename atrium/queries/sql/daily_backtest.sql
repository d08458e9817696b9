WITH picks AS (
    SELECT asked.mall_id, asked.max_wifi, asked.day, past.shop_id AS predicted
    FROM (SELECT DISTINCT mall_id, max_wifi, day FROM described_visits) asked
    JOIN described_visits past USING (mall_id, max_wifi) WHERE past.day < asked.day
    GROUP BY asked.mall_id, asked.max_wifi, asked.day, past.shop_id
    QUALIFY row_number() OVER (
        PARTITION BY asked.mall_id, asked.max_wifi, asked.day ORDER BY count(*) DESC, past.shop_id
    ) = 1
)
SELECT day, count(*) AS visits, count(predicted) AS answered,
       count(*) FILTER (predicted = shop_id) AS hits, hits / count(*) AS accuracy
FROM described_visits LEFT JOIN picks USING (mall_id, max_wifi, day) GROUP BY day
