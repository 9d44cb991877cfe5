WITH trails AS (
    SELECT list(regexp_extract(path, '^/[^/]*') ORDER BY instant, msg_id) AS sections
    FROM session_hits WHERE path LIKE '/%' GROUP BY visitor, visit
)
SELECT from_section, to_section, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_section) AS share
FROM (SELECT unnest(['entry'] || sections) AS from_section, unnest(sections || ['exit']) AS to_section FROM trails)
GROUP BY 1, 2
