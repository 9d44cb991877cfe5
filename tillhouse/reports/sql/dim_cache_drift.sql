WITH truth AS (
    SELECT dim_name, dim_key::VARCHAR AS dim_key, 'ok' AS status, dim_key::VARCHAR AS id, * EXCLUDE (dim_name, dim_key)
    FROM dim_sync
)
SELECT dim_name, dim_key,
       CASE WHEN d.status IS NULL THEN 'missing' WHEN t.status IS NULL THEN 'extra'
            WHEN d.status <> 'ok' THEN 'unreadable' WHEN d IS DISTINCT FROM t THEN 'stale' END AS drift
FROM truth t FULL JOIN decode_dimension d USING (dim_name, dim_key)
WHERE drift IS NOT NULL
