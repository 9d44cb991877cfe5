WITH entries AS (
    SELECT * FROM order_changes WHERE event_type <> 'delete'
    QUALIFY orderStatus IS DISTINCT FROM lag(orderStatus) OVER (PARTITION BY orderId ORDER BY seq)
), moves AS (
    SELECT orderId, lag(orderStatus) OVER own AS from_status, orderStatus AS to_status,
           date_diff('second', lag(committed) OVER own, committed) AS stay
    FROM entries WINDOW own AS (PARTITION BY orderId ORDER BY seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT orderId) AS orders, avg(stay) AS avg_seconds,
       max(stay) AS max_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves
WHERE from_status IS NOT NULL
GROUP BY 1, 2
