WITH RECURSIVE nodes AS (
    SELECT n.dim_name, n.dim_key AS id, p.dim_key AS parent
    FROM dim_sync n LEFT JOIN dim_sync p ON p.dim_name = n.dim_name AND p.dim_key::VARCHAR = n.parentId
    WHERE n.dim_name IN ('goods_cats', 'shop_cats', 'org')
), walks AS (
    SELECT dim_name, [id] AS trail, parent FROM nodes
    UNION ALL
    SELECT w.dim_name, list_append(trail, n.id), n.parent
    FROM walks w JOIN nodes n ON n.dim_name = w.dim_name AND n.id = w.parent
    WHERE NOT list_contains(trail, n.id)
)
SELECT dim_name, trail[1] AS node_id, trail[-1] AS ancestor_id, (len(trail) - 1)::INTEGER AS distance,
       parent IS NULL AS is_root
FROM walks
