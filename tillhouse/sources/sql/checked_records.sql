-- The records of the log (null msg_id) and of the backlog. sound is null outside the source tables.
WITH records AS (
    SELECT NULL AS msg_id, seq, src_table, event_type, cols, make_timestamp(epoch_us(commit_time)) AS committed
    FROM change_log
    UNION ALL
    SELECT msg_id, seq, tableName, eventType, map(field_names, field_values), NULL
    FROM source_change_stream WHERE valid
)
SELECT records.*,
       try_cast(regexp_extract(cols[key_field], '^[+-]?\d+$') AS BIGINT) AS row_key,
       CASE WHEN key_field IS NOT NULL THEN row_key IS NOT NULL AND (event_type = 'delete' OR NOT list_contains(
           [try_cast(regexp_extract(cols[f], '^[+-]?\d+$') AS BIGINT) IS NULL FOR f IN bigints]
           || [try_cast(regexp_extract(cols[f], '^[+-]?\d+$') AS INTEGER) IS NULL FOR f IN ints]
           || [NOT regexp_full_match(coalesce(cols[f], ''), '[+-]?\d+(\.\d+)?') FOR f IN decimals], true))
       END AS sound
FROM records LEFT JOIN numeric_fields USING (src_table)
