SELECT DISTINCT seq, IF(event_type = 'delete', 'delete', 'upsert') AS action, ogId,
       IF(event_type = 'delete', NULL, COLUMNS(* EXCLUDE (seq, event_type, goods_text, reason, ogId)))
FROM line_records
WHERE reason IS NULL
