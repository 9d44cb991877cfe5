SELECT 'dwd_order_detail' AS sink, * FROM dwd_order_detail
UNION ALL
SELECT 'order_detail_current', * FROM order_detail_current
