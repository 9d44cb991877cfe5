-- The messages of the JSON topics. doc maps each field to its last value, and is null for a non-object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM (SELECT 'cart_events' AS topic, * FROM cart_events
          UNION ALL SELECT 'comment_events', * FROM comment_events
          UNION ALL SELECT 'change_backlog', * FROM change_backlog)
), listed AS (
    SELECT *, list_reverse(json_keys(object)) AS labels, list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
)
SELECT topic, msg_id, received_at, body, object,
       map_from_entries([(label, texts[list_position(labels, label)]) FOR label IN list_distinct(labels)]) AS doc
FROM listed
