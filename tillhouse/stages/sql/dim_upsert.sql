SELECT * EXCLUDE (seq, deleted)
FROM dimension_log
WHERE NOT deleted
QUALIFY seq = max(seq) OVER (PARTITION BY dim_name, dim_key)
