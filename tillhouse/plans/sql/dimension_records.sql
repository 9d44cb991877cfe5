-- The dimension changes of the log and the backlog in the common layout.
SELECT src_table AS dim_name, row_key AS dim_key,
       cols[CASE src_table WHEN 'goods' THEN 'goodsName' WHEN 'shops' THEN 'shopName' WHEN 'org' THEN 'orgName'
                           ELSE 'catName' END] AS name,
       CASE src_table WHEN 'goods' THEN try_cast(cols['shopId'] AS BIGINT) END AS shopId,
       CASE src_table WHEN 'goods' THEN try_cast(cols['goodsCatId'] AS BIGINT) END AS goodsCatId,
       CASE src_table WHEN 'goods' THEN try_cast(cols['shopPrice'] AS DOUBLE) END AS shopPrice,
       CASE src_table WHEN 'shops' THEN try_cast(cols['areaId'] AS BIGINT) END AS areaId,
       CASE src_table WHEN 'shops' THEN cols['shopCompany'] END AS shopCompany,
       CASE WHEN src_table = 'org' THEN try_cast(cols['parentId'] AS BIGINT)::VARCHAR
            WHEN src_table LIKE '%cats' THEN cols['parentId'] END AS parentId,
       CASE src_table WHEN 'org' THEN try_cast(cols['orgLevel'] AS INTEGER) END AS orgLevel,
       CASE src_table WHEN 'goods_cats' THEN cols['cat_level'] END AS cat_level,
       CASE src_table WHEN 'shop_cats' THEN cols['catSort'] END AS catSort,
       seq, event_type = 'delete' AS deleted, msg_id
FROM checked_records
WHERE sound AND event_type IN ('insert', 'update', 'delete') AND src_table NOT IN ('orders', 'order_goods')
