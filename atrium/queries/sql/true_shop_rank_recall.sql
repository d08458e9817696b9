SELECT true_rank, count(*) AS visits, sum(count(*)) OVER (ORDER BY true_rank)::BIGINT AS covered,
       covered / sum(count(*)) OVER () AS recall
FROM (
    SELECT (v.longitude - s.longitude) * (v.longitude - s.longitude)
               + (v.latitude - s.latitude) * (v.latitude - s.latitude) AS distance,
           row_number() OVER (PARTITION BY row_id ORDER BY distance, s.shop_id)::INT AS true_rank
    FROM valid_visits v JOIN valid_shops s USING (mall_id) QUALIFY s.shop_id = v.shop_id
)
GROUP BY true_rank
