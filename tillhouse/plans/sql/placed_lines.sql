SELECT * FROM line_changes WHERE event_type = 'insert' QUALIFY seq = min(seq) OVER (PARTITION BY ogId)
