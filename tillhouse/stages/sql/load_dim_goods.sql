SELECT dim_key AS goodsId, name AS goodsName, shopId, goodsCatId, shopPrice FROM dim_bootstrap WHERE dim_name = 'goods'
