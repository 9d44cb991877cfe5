WITH seen AS (
    SELECT ip, count(*) FILTER (is_hit) AS hit_count, count(*) FILTER (NOT is_hit) AS add_count
    FROM (SELECT address AS ip, true AS is_hit FROM hits UNION ALL SELECT ip, false FROM cart_adds)
    WHERE ip IS NOT NULL GROUP BY ip
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(ip, '.')::BIGINT[] END AS n,
           CASE WHEN list_max(n) <= 255 THEN ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] END AS ip_number
    FROM seen
)
SELECT ip, ip_number, ip_start, place, hit_count AS hits, add_count AS cart_adds
FROM numbered LEFT JOIN ip_ranges ON ip_number BETWEEN ip_start AND ip_end
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_start DESC) = 1
