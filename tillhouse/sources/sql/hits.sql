-- The standard lines whose time is real.
SELECT *,
       IF(uid = '-', address, uid) AS visitor,
       CASE WHEN regexp_full_match(uid, 'u[1-9]\d{0,17}') THEN uid[2:]::BIGINT END AS userId,
       CASE WHEN method = 'GET' AND status < 400 AND regexp_full_match(path, '/goods/[1-9]\d{0,17}')
            THEN path[8:]::BIGINT END AS goodsId,
       nullif(regexp_replace(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1),
                             '^.*@|:\d*$', '', 'g'), '') AS referer_host
FROM log_lines
WHERE layout = 'standard' AND instant IS NOT NULL
