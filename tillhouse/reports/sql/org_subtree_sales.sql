SELECT dim_key AS orgId, name AS orgName, count(DISTINCT node_id) AS orgs,
       coalesce(sum(value) FILTER (node_id = dim_key), 0)::DOUBLE AS own_amount,
       coalesce(sum(value), 0)::DOUBLE AS total_amount, count(DISTINCT orderId) AS total_orders
FROM dim_sync o
JOIN hierarchy_closure h ON h.dim_name = o.dim_name AND ancestor_id = dim_key
LEFT JOIN sold_lines l ON l.areaId = node_id
WHERE o.dim_name = 'org'
GROUP BY 1, 2
