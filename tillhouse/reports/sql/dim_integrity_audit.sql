SELECT g.dim_name, g.dim_key, 'no_shop' AS problem, g.shopId::VARCHAR AS ref
FROM dim_sync g JOIN goods_paths p ON g.dim_name = 'goods' AND p.goodsId = g.dim_key
WHERE p.shopId IS NULL
UNION ALL
SELECT g.dim_name, g.dim_key,
       CASE WHEN goodsThirdCatId IS NULL THEN 'no_category' WHEN goodsFirstCatId IS NULL THEN 'short_path'
            WHEN c0.dim_key IS NOT NULL THEN 'deep_path' END AS problem,
       g.goodsCatId::VARCHAR
FROM dim_sync g JOIN goods_paths p ON g.dim_name = 'goods' AND p.goodsId = g.dim_key
LEFT JOIN dim_sync c1 ON c1.dim_name = 'goods_cats' AND c1.dim_key = goodsFirstCatId
LEFT JOIN dim_sync c0 ON c0.dim_name = 'goods_cats' AND c0.dim_key::VARCHAR = c1.parentId
WHERE problem IS NOT NULL
UNION ALL
SELECT dim_name, dim_key, 'no_org', areaId::VARCHAR
FROM dim_sync s ANTI JOIN dim_sync o ON o.dim_name = 'org' AND o.dim_key = s.areaId
WHERE dim_name = 'shops'
UNION ALL
SELECT dim_name, dim_key, 'no_parent', parentId
FROM dim_sync c ANTI JOIN dim_sync p ON p.dim_name = c.dim_name AND p.dim_key::VARCHAR = c.parentId
WHERE parentId NOT IN ('', '0')
