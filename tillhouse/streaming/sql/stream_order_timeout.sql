WITH watched AS (
    SELECT *, committed + INTERVAL 15 MINUTE AS deadline FROM placed_orders WHERE orderStatus = -2
)
SELECT w.orderId, w.userId, w.realTotalMoney::DOUBLE AS realTotalMoney, deadline,
       CASE WHEN c.seq IS NULL THEN 'open' WHEN c.event_type = 'delete' THEN 'deleted'
            WHEN c.isPay = 1 THEN 'paid_late' ELSE 'cancelled' END AS outcome,
       c.committed AS closed_at
FROM watched w
LEFT JOIN order_changes c
    ON c.orderId = w.orderId AND c.seq > w.seq AND (c.event_type = 'delete' OR c.isPay = 1 OR c.orderStatus = -1)
WHERE deadline < (SELECT max(committed) FROM log_records)
QUALIFY row_number() OVER (PARTITION BY w.orderId ORDER BY c.seq) = 1 AND (c.seq IS NULL OR c.committed > deadline)
