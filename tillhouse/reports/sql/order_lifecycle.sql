WITH reached AS (
    SELECT orderId,
           arg_min(committed, seq) FILTER (event_type = 'insert') AS placed_at,
           arg_min(committed, seq) FILTER (isPay = 1) AS paid_at,
           arg_min(committed, seq) FILTER (orderStatus = 1) AS shipped_at,
           arg_min(committed, seq) FILTER (orderStatus = 2) AS received_at,
           arg_min(committed, seq) FILTER (orderStatus IN (-1, -3)) AS aborted_at,
           date_diff('second', shipped_at, received_at) AS delivery_seconds,
           arg_max(orderStatus, seq) AS last_status
    FROM order_changes WHERE event_type <> 'delete' GROUP BY orderId
)
SELECT * FROM reached
RIGHT JOIN (SELECT orderId, arg_max(event_type, seq) = 'delete' AS deleted FROM order_changes GROUP BY 1) USING (orderId)
