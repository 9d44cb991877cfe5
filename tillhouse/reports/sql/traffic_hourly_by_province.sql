SELECT date_trunc('hour', instant) AS hour_start, province, count(*) AS hits, count(DISTINCT visitor) AS visitors,
       count(DISTINCT address) AS addresses, sum(coalesce(try_cast(nullif(bytes, '-') AS BIGINT), 0))::BIGINT AS body_bytes,
       count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors
FROM hits JOIN client_places ON ip = address
GROUP BY 1, 2
