SELECT seq, event_type, committed, row_key AS ogId, try_cast(cols['orderId'] AS BIGINT) AS orderId,
       try_cast(cols['goodsId'] AS BIGINT) AS goodsId, try_cast(cols['goodsNum'] AS BIGINT) AS goodsNum,
       goodsNum * try_cast(cols['goodsPrice'] AS DECIMAL(18, 9)) AS value
FROM log_changes
WHERE src_table = 'order_goods'
