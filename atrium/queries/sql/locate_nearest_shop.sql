SELECT row_id, shop_id, distance FROM requests LEFT JOIN nearest_to_request USING (row_id)
