SELECT seq, event_type, row_key AS ogId, fields['orderId']::BIGINT AS orderId, fields['goodsId']::BIGINT AS goodsId,
       fields['goodsNum']::BIGINT AS goodsNum, fields['goodsPrice']::DOUBLE AS goodsPrice
FROM (SELECT *, IF(event_type = 'delete', NULL, cols) AS fields FROM log_records)
WHERE src_table = 'order_goods' AND sound
