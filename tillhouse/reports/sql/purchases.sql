-- The placed lines of placed orders.
SELECT userId, goodsId, orderId, created FROM placed_orders JOIN placed_lines USING (orderId)
