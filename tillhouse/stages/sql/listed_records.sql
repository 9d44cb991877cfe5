-- Every record of the log, with its fields as two lists sorted by name.
SELECT seq, src_table, event_type, committed AS commit_time, row_key,
       coalesce(list_sort(map_keys(cols)), []) AS field_names, [cols[field] FOR field IN field_names] AS field_values
FROM log_records
