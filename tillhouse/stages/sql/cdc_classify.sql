SELECT *, CASE WHEN event_type IN ('insert', 'update') THEN 'upsert' WHEN event_type = 'delete' THEN 'delete' END AS action
FROM cdc_route_dimensions
WHERE action IS NOT NULL
