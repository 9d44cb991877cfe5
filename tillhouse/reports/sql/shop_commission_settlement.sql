WITH shares AS (
    SELECT settlementId, orderId, coalesce(shopId, 0) AS shopId, coalesce(value, 0) AS worth,
           commissionFee * coalesce(value / sum(value) OVER (PARTITION BY orderId), 1) AS portion
    FROM current_orders LEFT JOIN (SELECT * FROM sold_lines WHERE value > 0) USING (orderId)
    WHERE orderStatus = 2 AND dataFlag <> -1
)
SELECT settlementId, shopId, count(DISTINCT orderId) AS orders, sum(worth)::DOUBLE AS amount, sum(portion) AS commission
FROM shares
GROUP BY 1, 2
