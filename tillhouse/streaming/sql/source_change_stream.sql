WITH checked AS (
    SELECT *, try_cast(regexp_extract(doc['seq'], '^[+-]?\d+$') AS BIGINT) AS number,
           number IS NOT NULL AND doc['tableName'] IS NOT NULL AND doc['eventType'] IS NOT NULL
               AND (doc['columns'] IS NULL OR json_type(object, '$.columns') = 'OBJECT') AS valid,
           CASE WHEN valid THEN coalesce(doc['columns'], '{}') END AS fields
    FROM json_messages WHERE topic = 'change_backlog'
), listed AS (
    SELECT *, list_reverse(json_keys(fields)) AS labels, list_reverse(json_extract_string(fields, '$.*')) AS texts
    FROM checked
)
SELECT msg_id, valid, IF(valid, number, NULL) AS seq, IF(valid, doc['tableName'], NULL) AS tableName,
       IF(valid, doc['eventType'], NULL) AS eventType, list_sort(list_distinct(labels)) AS field_names,
       [texts[list_position(labels, label)] FOR label IN field_names] AS field_values
FROM listed
