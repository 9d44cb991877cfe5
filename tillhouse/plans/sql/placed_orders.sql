SELECT * FROM order_changes WHERE event_type = 'insert' QUALIFY seq = min(seq) OVER (PARTITION BY orderId)
