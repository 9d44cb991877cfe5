WITH documents AS (
    SELECT seq, to_json(o) AS document
    FROM project_order o WHERE seq IN (SELECT seq FROM change_log WHERE event_type = 'insert')
)
SELECT seq,
       '{' || array_to_string([
           '"' || field || '":' || json_extract(document, field)
           FOR field IN list_sort(json_keys(document))
           IF field <> 'seq' AND json_type(document, field) <> 'NULL'], ',') || '}' AS message
FROM documents
