-- Every access log line with its fields. layout is null for a line of neither format.
WITH matched AS (
    SELECT *, unnest(regexp_extract(
        coalesce(log_line, ''),
        '(?s)^(\S+) (\S+) (\S+) \[([^\]]+)\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-)'
        || ' "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"( "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?$',
        ['uid', 'address', 'logname', 'logged', 'request', 'code', 'bytes', 'referer', 'agent',
         'headers', 'cookie', 'addr']))
    FROM access_log
)
SELECT *,
       CASE WHEN headers <> '' THEN 'extended' WHEN uid <> '' THEN 'standard' END AS layout,
       try_cast(code AS INTEGER) AS status,
       CASE WHEN regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') THEN string_split(request, ' ') END AS pieces,
       pieces[1] AS method, pieces[2] AS url, pieces[3] AS protocol,
       regexp_extract(url, '^[^?#]*') AS path,
       CASE WHEN regexp_matches(url, '^[^#]*\?') THEN regexp_extract(url, '\?([^#]*)', 1) END AS query,
       CASE WHEN regexp_full_match(logged, '\d\d/[A-Z][a-z][a-z]/\d{4}(:[0-5]\d){3} [+-]\d\d[0-5]\d')
                 AND logged[23:] <= '1800'
            THEN try_strptime(logged[:20], '%d/%b/%Y:%H:%M:%S') END AS local_time,
       CASE WHEN local_time IS NOT NULL
            THEN (logged[22] || '1')::INTEGER * (logged[23:24]::INTEGER * 60 + logged[25:26]::INTEGER)
       END AS offset_minutes,
       local_time - to_minutes(offset_minutes) AS instant
FROM matched
