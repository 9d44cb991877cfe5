WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY address ORDER BY instant RANGE INTERVAL 59 SECOND PRECEDING) AS recent FROM hits
)
SELECT address AS ip, max(recent) AS peak_hits, first(instant ORDER BY recent DESC, instant) AS peak_at,
       min(instant) FILTER (recent >= 30) AS first_burst_at, count(*) AS hits, count(DISTINCT path) AS paths
FROM loads
GROUP BY address
HAVING peak_hits >= 30
