SELECT * FROM shop_classes
