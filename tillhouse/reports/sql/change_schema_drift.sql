WITH records AS (
    SELECT DISTINCT ON (seq) * FROM change_log WHERE event_type IN ('insert', 'update')
), entries AS (
    SELECT seq, src_table, total, unnest(map_keys(cols)) AS field, unnest(map_values(cols)) AS content
    FROM (SELECT *, count(*) OVER (PARTITION BY src_table) AS total FROM records)
)
SELECT src_table, field, count(*) AS present, total - count(*) AS absent,
       count(*) - count(content) AS nulls, count(*) FILTER (content = '') AS empties,
       count(try_cast(regexp_extract(content, '^[+-]?\d+$') AS BIGINT)) AS integers,
       count(*) FILTER (regexp_full_match(content, '[+-]?\d+\.\d+')) AS decimals,
       count(content) - empties - integers - decimals AS others,
       min(seq) AS first_seq, max(seq) AS last_seq, max(length(content))::INTEGER AS max_length
FROM entries
GROUP BY src_table, field, total
