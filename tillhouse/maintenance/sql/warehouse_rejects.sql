SELECT 'dim_sync' AS job, seq AS position, 'number' AS reason, NULL::VARCHAR AS raw
FROM log_records
WHERE NOT sound AND event_type IN ('insert', 'update', 'delete') AND src_table NOT IN ('orders', 'order_goods')
UNION ALL SELECT 'dwd_order', seq, 'number', NULL
FROM log_records WHERE NOT sound AND event_type = 'insert' AND src_table = 'orders'
UNION ALL SELECT 'order_detail_current', seq, reason, NULL FROM line_records WHERE reason IS NOT NULL
UNION ALL SELECT 'dwd_goods', seq, reason, NULL FROM goods_records WHERE reason IS NOT NULL
UNION ALL SELECT 'dwd_cart', msg_id, reason, body FROM cart_messages WHERE reason IS NOT NULL
UNION ALL SELECT 'dwd_comments', msg_id, reason, body FROM review_messages WHERE reason IS NOT NULL
UNION ALL SELECT 'dwd_click_log', msg_id, IF(layout = 'standard', 'time', 'format'), log_line
FROM log_lines ANTI JOIN hits USING (msg_id)
