-- The current wide lines with their exact value.
SELECT *, goodsNum * goodsPrice::VARCHAR::DECIMAL(18, 9) AS value FROM order_detail_current
