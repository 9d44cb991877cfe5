SELECT * EXCLUDE (seq, event_type, goods_text, reason)
FROM line_records
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY ogId ORDER BY seq DESC) = 1 AND event_type <> 'delete'
