SELECT * FROM listed_records WHERE src_table IN ('goods', 'shops', 'goods_cats', 'org', 'shop_cats')
