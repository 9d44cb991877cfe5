SELECT seq, coalesce(k1.dim_key::VARCHAR, '') AS shopCatId1, IF(k1.dim_key IS NULL, '', k1.name) AS shopCatName1,
       coalesce(k2.dim_key::VARCHAR, '') AS shopCatId2, IF(k2.dim_key IS NULL, '', k2.name) AS shopCatName2
FROM change_log
LEFT JOIN dim_sync k1 ON k1.dim_name = 'shop_cats' AND k1.dim_key::VARCHAR = cols['shopCatId1']
LEFT JOIN dim_sync k2 ON k2.dim_name = 'shop_cats' AND k2.dim_key::VARCHAR = cols['shopCatId2']
WHERE src_table = 'goods'
