SELECT seq, c3.dim_key AS goodsThirdCatId, c3.name AS goodsThirdCatName, c2.dim_key AS goodsSecondCatId,
       c2.name AS goodsSecondCatName, c1.dim_key AS goodsFirstCatId, c1.name AS goodsFirstCatName
FROM change_log
LEFT JOIN dim_sync c3 ON c3.dim_name = 'goods_cats' AND c3.dim_key::VARCHAR = cols['goodsCatId']
LEFT JOIN dim_sync c2 ON c2.dim_name = 'goods_cats' AND c2.dim_key::VARCHAR = c3.parentId
LEFT JOIN dim_sync c1 ON c1.dim_name = 'goods_cats' AND c1.dim_key::VARCHAR = c2.parentId
WHERE src_table = 'goods'
