-- Every line record, widened as of its own position, with the reason if it is rejected.
SELECT r.seq, r.event_type, r.cols['goodsId'] AS goods_text,
       CASE WHEN NOT r.sound THEN 'number' WHEN r.event_type = 'delete' THEN NULL
            WHEN g.id IS NULL THEN 'goods' WHEN c1.id IS NULL THEN 'category' END AS reason,
       r.row_key AS ogId, try_cast(r.cols['orderId'] AS BIGINT) AS orderId,
       try_cast(r.cols['goodsId'] AS BIGINT) AS goodsId, try_cast(r.cols['goodsNum'] AS BIGINT) AS goodsNum,
       try_cast(r.cols['goodsPrice'] AS DOUBLE) AS goodsPrice, g.name AS goodsName, coalesce(s.dim_key, 0) AS shopId,
       c3.dim_key AS goodsThirdCatId, c3.name AS goodsThirdCatName,
       c2.dim_key AS goodsSecondCatId, c2.name AS goodsSecondCatName,
       c1.dim_key AS goodsFirstCatId, c1.name AS goodsFirstCatName, coalesce(s.areaId, 0) AS areaId,
       IF(s.id IS NULL, '', s.name) AS shopName, IF(s.id IS NULL, '', s.shopCompany) AS shopCompany,
       coalesce(o2.dim_key, 0) AS cityId, IF(o2.id IS NULL, '', o2.name) AS cityName,
       coalesce(o1.dim_key, 0) AS regionId, IF(o1.id IS NULL, '', o1.name) AS regionName
FROM log_records r
LEFT JOIN dimension_versions g
    ON g.dim_name = 'goods' AND g.id = r.cols['goodsId'] AND r.seq BETWEEN g.seq AND g.last_seq
LEFT JOIN dimension_versions c3
    ON c3.dim_name = 'goods_cats' AND c3.dim_key = g.goodsCatId AND r.seq BETWEEN c3.seq AND c3.last_seq
LEFT JOIN dimension_versions c2
    ON c2.dim_name = 'goods_cats' AND c2.id = c3.parentId AND r.seq BETWEEN c2.seq AND c2.last_seq
LEFT JOIN dimension_versions c1
    ON c1.dim_name = 'goods_cats' AND c1.id = c2.parentId AND r.seq BETWEEN c1.seq AND c1.last_seq
LEFT JOIN dimension_versions s
    ON s.dim_name = 'shops' AND s.dim_key = g.shopId AND r.seq BETWEEN s.seq AND s.last_seq
LEFT JOIN dimension_versions o2
    ON o2.dim_name = 'org' AND o2.dim_key = s.areaId AND r.seq BETWEEN o2.seq AND o2.last_seq
LEFT JOIN dimension_versions o1
    ON o1.dim_name = 'org' AND o1.id = o2.parentId AND r.seq BETWEEN o1.seq AND o1.last_seq
WHERE r.src_table = 'order_goods'
