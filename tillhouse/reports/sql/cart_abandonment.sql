SELECT msg_id, a.userId, a.goodsId, added_at, orderId IS NULL AS abandoned, orderId,
       date_diff('second', added_at, created) AS seconds_to_order
FROM (SELECT *, date_trunc('second', instant) AS added_at FROM cart_adds WHERE userId <> '' AND goodsId <> '') a
LEFT JOIN purchases p ON p.userId::VARCHAR = a.userId AND p.goodsId::VARCHAR = a.goodsId
    AND created BETWEEN added_at AND added_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY created, orderId) = 1
