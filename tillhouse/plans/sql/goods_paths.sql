-- Each current goods with the rows that its two chains reach.
SELECT g.dim_key AS goodsId, g.name AS goodsName, g.shopPrice,
       c3.dim_key AS goodsThirdCatId, c3.name AS goodsThirdCatName,
       c2.dim_key AS goodsSecondCatId, c2.name AS goodsSecondCatName,
       c1.dim_key AS goodsFirstCatId, c1.name AS goodsFirstCatName,
       s.dim_key AS shopId, s.name AS shopName, s.areaId, s.shopCompany,
       o2.dim_key AS cityId, o2.name AS cityName, o1.dim_key AS regionId, o1.name AS regionName,
       c1.dim_key IS NOT NULL AND o1.dim_key IS NOT NULL AS complete
FROM dim_sync g
LEFT JOIN dim_sync c3 ON c3.dim_name = 'goods_cats' AND c3.dim_key = g.goodsCatId
LEFT JOIN dim_sync c2 ON c2.dim_name = 'goods_cats' AND c2.dim_key::VARCHAR = c3.parentId
LEFT JOIN dim_sync c1 ON c1.dim_name = 'goods_cats' AND c1.dim_key::VARCHAR = c2.parentId
LEFT JOIN dim_sync s ON s.dim_name = 'shops' AND s.dim_key = g.shopId
LEFT JOIN dim_sync o2 ON o2.dim_name = 'org' AND o2.dim_key = s.areaId
LEFT JOIN dim_sync o1 ON o1.dim_name = 'org' AND o1.dim_key::VARCHAR = o2.parentId
WHERE g.dim_name = 'goods'
