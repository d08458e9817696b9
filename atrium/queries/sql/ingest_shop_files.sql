SELECT * FROM parsed_shop_lines
