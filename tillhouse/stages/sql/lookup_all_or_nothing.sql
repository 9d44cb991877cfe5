SELECT msg_id, complete, shopPrice AS goodsPrice, goodsName, goodsThirdCatName AS goodsCat3,
       goodsSecondCatName AS goodsCat2, goodsFirstCatName AS goodsCat1, shopId::VARCHAR AS shopId, shopName,
       regionId::VARCHAR AS shopProvinceId, regionName AS shopProvinceName, cityId::VARCHAR AS shopCityId,
       cityName AS shopCityName
FROM cart_adds c JOIN goods_paths g ON g.goodsId::VARCHAR = c.goodsId AND complete
UNION ALL
SELECT msg_id, false, 0, '', '', '', '', '', '', '', '', '', ''
FROM cart_adds c ANTI JOIN goods_paths g ON g.goodsId::VARCHAR = c.goodsId AND complete
