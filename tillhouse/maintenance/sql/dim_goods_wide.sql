SELECT * EXCLUDE (areaId, shopCompany) FROM goods_paths
