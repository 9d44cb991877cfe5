SELECT seq, dim_key AS shopId, name AS shopName, shopCompany, areaId
FROM change_log LEFT JOIN dim_sync ON dim_name = 'shops' AND dim_key::VARCHAR = cols['shopId']
WHERE src_table = 'goods'
