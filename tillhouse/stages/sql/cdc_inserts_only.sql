SELECT * FROM listed_records WHERE src_table IN ('orders', 'order_goods') AND event_type = 'insert'
