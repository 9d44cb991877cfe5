-- Every goods record with what the dimensions held at its position, and the reason if it is rejected.
SELECT r.seq, r.cols, r.row_key AS goodsId,
       CASE WHEN r.row_key IS NULL THEN 'number' WHEN c1.id IS NULL THEN 'category' END AS reason,
       IF(s.id IS NULL, '', s.name) AS shopName,
       c3.dim_key AS goodsThirdCatId, c3.name AS goodsThirdCatName,
       c2.dim_key AS goodsSecondCatId, c2.name AS goodsSecondCatName,
       c1.dim_key AS goodsFirstCatId, c1.name AS goodsFirstCatName,
       coalesce(k1.id, '') AS shopCatId1, IF(k1.id IS NULL, '', k1.name) AS shopCatName1,
       coalesce(k2.id, '') AS shopCatId2, IF(k2.id IS NULL, '', k2.name) AS shopCatName2,
       coalesce(o2.dim_key, 0) AS cityId, IF(o2.id IS NULL, '', o2.name) AS cityName,
       coalesce(o1.dim_key, 0) AS regionId, IF(o1.id IS NULL, '', o1.name) AS regionName
FROM log_records r
LEFT JOIN dimension_versions c3
    ON c3.dim_name = 'goods_cats' AND c3.id = r.cols['goodsCatId'] AND r.seq BETWEEN c3.seq AND c3.last_seq
LEFT JOIN dimension_versions c2
    ON c2.dim_name = 'goods_cats' AND c2.id = c3.parentId AND r.seq BETWEEN c2.seq AND c2.last_seq
LEFT JOIN dimension_versions c1
    ON c1.dim_name = 'goods_cats' AND c1.id = c2.parentId AND r.seq BETWEEN c1.seq AND c1.last_seq
LEFT JOIN dimension_versions s
    ON s.dim_name = 'shops' AND s.id = r.cols['shopId'] AND r.seq BETWEEN s.seq AND s.last_seq
LEFT JOIN dimension_versions o2
    ON o2.dim_name = 'org' AND o2.dim_key = s.areaId AND r.seq BETWEEN o2.seq AND o2.last_seq
LEFT JOIN dimension_versions o1
    ON o1.dim_name = 'org' AND o1.id = o2.parentId AND r.seq BETWEEN o1.seq AND o1.last_seq
LEFT JOIN dimension_versions k1
    ON k1.dim_name = 'shop_cats' AND k1.id = r.cols['shopCatId1'] AND r.seq BETWEEN k1.seq AND k1.last_seq
LEFT JOIN dimension_versions k2
    ON k2.dim_name = 'shop_cats' AND k2.id = r.cols['shopCatId2'] AND r.seq BETWEEN k2.seq AND k2.last_seq
WHERE r.src_table = 'goods'
