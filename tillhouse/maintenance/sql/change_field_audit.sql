WITH paired AS (
    SELECT *, lag(seq) OVER own AS previous_seq, lag(event_type) OVER own AS previous_event, lag(cols) OVER own AS old
    FROM log_changes WINDOW own AS (PARTITION BY src_table, row_key ORDER BY seq)
), named AS (
    SELECT *, unnest(list_distinct(map_keys(old) || map_keys(cols))) AS field
    FROM paired WHERE event_type <> 'delete' AND previous_event <> 'delete'
)
SELECT seq, field, src_table, row_key, previous_seq, committed AS changed_at,
       old[field] AS old_value, cols[field] AS new_value
FROM named
WHERE old_value IS DISTINCT FROM new_value
