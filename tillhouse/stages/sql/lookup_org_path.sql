SELECT seq, s.shopId, s.shopName, o2.dim_key AS cityId, o2.name AS cityName, o1.dim_key AS regionId, o1.name AS regionName
FROM lookup_shop s
LEFT JOIN dim_sync o2 ON o2.dim_name = 'org' AND o2.dim_key = s.areaId
LEFT JOIN dim_sync o1 ON o1.dim_name = 'org' AND o1.dim_key::VARCHAR = o2.parentId
