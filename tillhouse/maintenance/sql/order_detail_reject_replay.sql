SELECT DISTINCT r.seq, r.ogId, r.goodsId, r.reason, g.goodsId IS NOT NULL AS recovered, g.goodsName, g.goodsFirstCatId,
       IF(recovered, coalesce(g.shopId, 0), NULL) AS shopId, IF(recovered, coalesce(g.regionId, 0), NULL) AS regionId
FROM line_records r LEFT JOIN goods_paths g ON g.goodsId::VARCHAR = r.goods_text AND g.goodsFirstCatId IS NOT NULL
WHERE r.event_type = 'insert' AND r.reason IN ('goods', 'category')
