SELECT ogId, l.orderId, goodsId, value::DOUBLE AS amount, l.committed AS line_time,
       o.orderId IS NOT NULL AS matched, userId, orderSrc, payType
FROM placed_lines l
LEFT JOIN placed_orders o ON o.orderId = l.orderId AND abs(epoch(o.committed) - epoch(l.committed)) <= 600
