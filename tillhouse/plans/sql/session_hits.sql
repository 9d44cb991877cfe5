-- Each hit with the number of its visitor's session.
WITH gaps AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY visitor ORDER BY instant, msg_id) AS gap FROM hits
)
SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY visitor ORDER BY instant, msg_id) AS visit
FROM gaps
