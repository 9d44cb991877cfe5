SELECT * FROM order_changes QUALIFY seq = max(seq) OVER (PARTITION BY orderId) AND event_type <> 'delete'
