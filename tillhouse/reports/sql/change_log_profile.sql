SELECT committed::DATE AS commit_day, src_table, event_type, count(*) AS records,
       count(*) - count(DISTINCT seq) AS redelivered,
       IF(count(sound) = 0, NULL, count(DISTINCT seq) FILTER (NOT sound)) AS unsound,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM log_records
GROUP BY 1, 2, 3
