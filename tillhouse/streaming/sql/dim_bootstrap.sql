SELECT 'goods' AS dim_name, goods_id AS dim_key, goods_name AS name, coalesce(shop_id, 0) AS shopId,
       coalesce(goods_cat_id, 0) AS goodsCatId, coalesce(shop_price, 0)::DOUBLE AS shopPrice
FROM src_goods
UNION ALL BY NAME
SELECT 'shops' AS dim_name, shop_id AS dim_key, shop_name AS name, coalesce(area_id, 0) AS areaId,
       shop_company AS shopCompany
FROM src_shops
UNION ALL BY NAME
SELECT 'org' AS dim_name, org_id AS dim_key, org_name AS name, coalesce(parent_id, 0)::VARCHAR AS parentId,
       coalesce(org_level, 0) AS orgLevel
FROM src_org
UNION ALL BY NAME
SELECT 'goods_cats' AS dim_name, cat_id AS dim_key, cat_name AS name, parent_id::VARCHAR AS parentId,
       cat_level::VARCHAR AS cat_level
FROM src_goods_cats
UNION ALL BY NAME
SELECT 'shop_cats' AS dim_name, cat_id AS dim_key, cat_name AS name, parent_id::VARCHAR AS parentId,
       cat_sort::VARCHAR AS catSort
FROM src_shop_cats
