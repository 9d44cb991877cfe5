-- Merging into an empty object drops the null fields.
SELECT dim_name, dim_key::VARCHAR AS dim_key,
       json_merge_patch('{}', CASE dim_name
           WHEN 'goods' THEN json_object('goodsCatId', goodsCatId, 'goodsId', dim_key, 'goodsName', name,
                                         'shopId', shopId, 'shopPrice', shopPrice)
           WHEN 'shops' THEN json_object('areaId', areaId, 'shopCompany', shopCompany, 'shopId', dim_key,
                                         'shopName', name)
           WHEN 'org' THEN json_object('orgId', dim_key, 'orgLevel', orgLevel, 'orgName', name,
                                       'parentId', parentId::BIGINT)
           ELSE json_object('catId', dim_key::VARCHAR, 'catName', name, 'catSort', catSort,
                            'cat_level', cat_level, 'parentId', parentId) END)::VARCHAR AS doc
FROM dim_sync
