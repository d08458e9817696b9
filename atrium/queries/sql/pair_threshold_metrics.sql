WITH shares AS (
    SELECT max_wifi, shop_id, count(*) AS part, sum(count(*)) OVER (PARTITION BY max_wifi) AS whole
    FROM described_visits WHERE day < '2017-08-25' GROUP BY max_wifi, shop_id
), scored AS (
    SELECT s.shop_id = v.shop_id AS positive, coalesce(part, 0) AS part, coalesce(whole, 1) AS whole
    FROM described_visits v JOIN valid_shops s USING (mall_id)
    LEFT JOIN shares ON shares.max_wifi = v.max_wifi AND shares.shop_id = s.shop_id
    WHERE day >= '2017-08-25'
)
SELECT pct::INT AS threshold_pct,
       count(*) FILTER (100 * part > pct * whole AND positive) AS tp,
       count(*) FILTER (100 * part > pct * whole AND NOT positive) AS fp,
       count(*) FILTER (100 * part <= pct * whole AND positive) AS fn,
       count(*) FILTER (100 * part <= pct * whole AND NOT positive) AS tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM range(10, 100, 10) thresholds(pct) LEFT JOIN scored ON true GROUP BY pct
