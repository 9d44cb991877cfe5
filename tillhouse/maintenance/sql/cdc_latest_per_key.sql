SELECT src_table, row_key, max(c.seq) AS seq, arg_max(event_type, c.seq) AS event_type,
       arg_max(committed, c.seq) AS commit_time, count(*) AS changes, min(c.seq) AS first_seq
FROM log_changes c
GROUP BY src_table, row_key
