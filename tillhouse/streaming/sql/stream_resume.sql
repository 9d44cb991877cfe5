WITH winners AS (
    SELECT * FROM dimension_records
    QUALIFY row_number() OVER (PARTITION BY dim_name, dim_key ORDER BY seq DESC, msg_id NULLS FIRST) = 1
), differing AS (
    (SELECT * EXCLUDE (seq, deleted, msg_id) FROM winners WHERE NOT deleted EXCEPT SELECT * FROM dim_sync)
    UNION ALL
    SELECT dim_sync.* FROM dim_sync JOIN winners USING (dim_name, dim_key) WHERE deleted
)
SELECT dim_name, dim_key,
       CASE WHEN w.deleted THEN 'removed' WHEN o.dim_key IS NULL THEN 'added' ELSE 'changed' END AS effect,
       o.name AS old_name, IF(w.deleted, NULL, w.name) AS new_name, w.seq
FROM differing JOIN winners w USING (dim_name, dim_key) LEFT JOIN dim_sync o USING (dim_name, dim_key)
