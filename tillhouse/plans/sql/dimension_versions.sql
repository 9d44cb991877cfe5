-- Each row that a dimension ever held, with its id as text and its first and last position.
SELECT * EXCLUDE (deleted), dim_key::VARCHAR AS id,
       lead(seq - 1, 1, 9223372036854775807) OVER (PARTITION BY dim_name, dim_key ORDER BY seq) AS last_seq
FROM dimension_log
QUALIFY NOT deleted
