WITH steps AS (
    SELECT c.*, lag(seq) OVER own AS previous_seq,
           coalesce(lag(event_type) OVER own <> 'delete', dim_key IS NOT NULL) AS existed
    FROM log_changes c LEFT JOIN dim_bootstrap ON dim_name = src_table AND dim_key = row_key
    WINDOW own AS (PARTITION BY src_table, row_key ORDER BY seq)
)
SELECT seq, src_table, row_key,
       CASE WHEN existed AND event_type = 'insert' THEN 'insert_existing'
            WHEN NOT existed AND event_type = 'update' THEN 'update_missing'
            WHEN NOT existed AND event_type = 'delete' THEN 'delete_missing' END AS anomaly,
       previous_seq
FROM steps
WHERE anomaly IS NOT NULL
