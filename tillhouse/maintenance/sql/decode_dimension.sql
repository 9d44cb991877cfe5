WITH objects AS (
    SELECT *, CASE WHEN doc IS NULL THEN IF(dim_name LIKE '%cats',
                       '{"catId":"","parentId":"","catName":"","cat_level":"","catSort":""}',
                       '{"goodsId":0,"goodsName":"","shopId":0,"goodsCatId":0,"shopPrice":0,"areaId":0,"shopName":"",
                         "shopCompany":"","orgId":0,"parentId":0,"orgName":"","orgLevel":0}')
                   WHEN json_valid(doc) THEN IF(json_type(doc) = 'OBJECT', doc, NULL) END::JSON AS j
    FROM dim_cache WHERE dim_name IN ('goods', 'shops', 'org', 'goods_cats', 'shop_cats')
), typed AS (
    SELECT dim_name, dim_key, try_cast(regexp_extract(j->>'goodsId', '^[+-]?\d+$') AS BIGINT)::VARCHAR AS id,
           j->>'goodsName' AS name, try_cast(regexp_extract(j->>'shopId', '^[+-]?\d+$') AS BIGINT) AS shopId,
           try_cast(regexp_extract(j->>'goodsCatId', '^[+-]?\d+$') AS BIGINT) AS goodsCatId,
           try_cast(regexp_extract(j->>'shopPrice', '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS shopPrice,
           (id || shopId || goodsCatId || shopPrice) IS NOT NULL AS usable
    FROM objects WHERE dim_name = 'goods'
    UNION ALL BY NAME
    SELECT dim_name, dim_key, try_cast(regexp_extract(j->>'shopId', '^[+-]?\d+$') AS BIGINT)::VARCHAR AS id,
           j->>'shopName' AS name, try_cast(regexp_extract(j->>'areaId', '^[+-]?\d+$') AS BIGINT) AS areaId,
           j->>'shopCompany' AS shopCompany, (id || areaId) IS NOT NULL AS usable
    FROM objects WHERE dim_name = 'shops'
    UNION ALL BY NAME
    SELECT dim_name, dim_key, try_cast(regexp_extract(j->>'orgId', '^[+-]?\d+$') AS BIGINT)::VARCHAR AS id,
           j->>'orgName' AS name, try_cast(regexp_extract(j->>'parentId', '^[+-]?\d+$') AS BIGINT)::VARCHAR AS parentId,
           try_cast(regexp_extract(j->>'orgLevel', '^[+-]?\d+$') AS INTEGER) AS orgLevel,
           (id || parentId || orgLevel) IS NOT NULL AS usable
    FROM objects WHERE dim_name = 'org'
    UNION ALL BY NAME
    SELECT dim_name, dim_key, j->>'catId' AS id, j->>'catName' AS name, j->>'parentId' AS parentId,
           IF(dim_name = 'goods_cats', j->>'cat_level', NULL) AS cat_level,
           IF(dim_name = 'shop_cats', j->>'catSort', NULL) AS catSort, j IS NOT NULL AS usable
    FROM objects WHERE dim_name LIKE '%cats'
)
SELECT dim_name, dim_key, CASE WHEN doc IS NULL THEN 'default' WHEN usable THEN 'ok' ELSE 'rejected' END AS status,
       t.* EXCLUDE (dim_name, dim_key, usable)
FROM objects LEFT JOIN (SELECT * FROM typed WHERE usable) t USING (dim_name, dim_key)
