SELECT window_start, count(*) AS hits, count(*) FILTER (status BETWEEN 500 AND 599) AS errors,
       errors / count(*) AS error_rate
FROM (SELECT status, time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM hits)
GROUP BY window_start
HAVING errors >= 3 AND errors * 10 >= count(*)
