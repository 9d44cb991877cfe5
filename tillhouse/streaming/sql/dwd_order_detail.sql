SELECT * EXCLUDE (seq, event_type, goods_text, reason) FROM line_records WHERE reason IS NULL AND event_type = 'insert'
