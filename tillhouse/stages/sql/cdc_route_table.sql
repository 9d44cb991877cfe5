SELECT * FROM listed_records WHERE src_table = 'order_goods'
