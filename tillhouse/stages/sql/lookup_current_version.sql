SELECT r.seq, dim_key AS goodsId, name AS goodsName, shopId, goodsCatId, shopPrice
FROM change_log r
LEFT JOIN dimension_versions g ON dim_name = 'goods' AND id = cols['goodsId'] AND r.seq BETWEEN g.seq AND g.last_seq
WHERE src_table = 'order_goods'
