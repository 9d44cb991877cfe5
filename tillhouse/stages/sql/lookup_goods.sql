SELECT msg_id, dim_key AS goodsId, name AS goodsName, shopId, goodsCatId, shopPrice
FROM cart_adds c LEFT JOIN dim_sync ON dim_name = 'goods' AND dim_key::VARCHAR = c.goodsId
