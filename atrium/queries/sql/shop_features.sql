SELECT * FROM shops_by_history
