SELECT 'shops' AS name, count(*) AS row_count FROM shops
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'requests', count(*) FROM requests
UNION ALL SELECT 'valid_shops', count(*) FROM valid_shops
UNION ALL SELECT 'valid_visits', count(*) FROM valid_visits
UNION ALL SELECT 'valid_requests', count(*) FROM valid_requests
UNION ALL SELECT 'training_pairs', count(*)
          FROM valid_visits v JOIN partners p ON p.true_shop_id = v.shop_id
UNION ALL SELECT 'candidate_pairs', count(*) FROM valid_requests JOIN valid_shops USING (mall_id)
