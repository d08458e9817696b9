SELECT merged.*, CASE
    WHEN stored.shop_id IS NULL THEN 'inserted'
    WHEN merged IS NOT DISTINCT FROM stored THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM merged_shops merged LEFT JOIN valid_shops stored ON stored.shop_id = merged.shop_id
