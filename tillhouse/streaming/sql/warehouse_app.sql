SELECT 'dim_' || dim_name AS output_name, count(dim_key) AS row_count
FROM (SELECT unnest(['goods', 'shops', 'goods_cats', 'org', 'shop_cats']) AS dim_name)
LEFT JOIN dim_sync USING (dim_name)
GROUP BY dim_name
UNION ALL SELECT 'dwd_order', count(*) FROM dwd_order
UNION ALL SELECT 'dwd_order_detail', count(*) FROM dwd_order_detail
UNION ALL SELECT 'order_detail_current', count(*) FROM order_detail_current
UNION ALL SELECT 'dwd_goods', count(*) FROM dwd_goods
UNION ALL SELECT 'dwd_cart', count(*) FROM cart_adds
UNION ALL SELECT 'dwd_comments', count(*) FROM reviews
UNION ALL SELECT 'dwd_click_log', count(*) FROM hits
