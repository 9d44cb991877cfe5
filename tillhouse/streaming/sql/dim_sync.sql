SELECT * EXCLUDE (seq, deleted)
FROM dimension_log
QUALIFY seq = max(seq) OVER (PARTITION BY dim_name, dim_key) AND NOT deleted
