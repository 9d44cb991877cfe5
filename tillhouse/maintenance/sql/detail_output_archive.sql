WITH timed AS (
    SELECT 'dwd_order' AS output_name, createTime AS time_text, to_json(r) AS record FROM dwd_order r
    UNION ALL
    SELECT 'dwd_goods', modifyTime, to_json(r) FROM dwd_goods r
    UNION ALL
    SELECT 'dwd_cart', addTime, to_json(r) FROM dwd_cart r
    UNION ALL
    SELECT 'dwd_comments', createTime, to_json(r) FROM dwd_comments r
    UNION ALL
    SELECT 'dwd_click_log', requestDateTime, to_json(r) FROM dwd_click_log r
), dated AS (
    SELECT output_name, record,
           try_strptime(regexp_extract(time_text, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'), '%Y-%m-%d %H:%M:%S')::DATE
               AS event_day
    FROM timed
), order_days AS (
    SELECT (record ->> 'orderId')::BIGINT AS orderId, min(event_day) AS event_day
    FROM dated WHERE output_name = 'dwd_order' GROUP BY ALL
), archived AS (
    SELECT * FROM dated
    UNION ALL
    SELECT 'dwd_order_detail', to_json(r), event_day FROM dwd_order_detail r LEFT JOIN order_days USING (orderId)
)
SELECT output_name, event_day, count(*) AS row_count, count(DISTINCT record) AS distinct_rows,
       sum(len([kind FOR kind IN json_type(record, '$.*') IF kind = 'NULL']))::BIGINT AS null_values
FROM archived
GROUP BY ALL
