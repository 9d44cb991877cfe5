WITH arrivals AS (
    SELECT topic, instant, epoch_us(received_at) AS arrived, floor((arrived - epoch_us(instant)) / 1000)::BIGINT AS delay
    FROM (SELECT 'access_log' AS topic, received_at, instant FROM hits
          UNION ALL SELECT 'cart_events', received_at, instant FROM cart_adds
          UNION ALL SELECT 'comment_events', received_at, instant FROM reviews)
), compared AS (
    SELECT *, max(instant) OVER (PARTITION BY topic ORDER BY arrived
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrivals
)
SELECT topic, make_timestamp(arrived)::DATE AS received_day, count(*) AS events,
       count(*) FILTER (delay > 60000) AS over_minute, count(*) FILTER (delay > 3600000) AS over_hour,
       max(delay) AS max_delay_ms, count(*) FILTER (instant < newest) AS out_of_order
FROM compared
GROUP BY 1, 2
