SELECT * FROM line_changes QUALIFY seq = max(seq) OVER (PARTITION BY ogId) AND event_type <> 'delete'
