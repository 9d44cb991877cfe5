WITH calendar AS (
    SELECT unnest(generate_series(min(committed)::DATE, max(committed)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_day
    FROM order_changes
), states AS (
    SELECT * FROM calendar JOIN order_changes ON committed::DATE <= snapshot_day
    QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_day, orderId)
)
SELECT snapshot_day, orderStatus, count(*) AS orders, sum(realTotalMoney)::DOUBLE AS amount
FROM states
WHERE event_type <> 'delete'
GROUP BY 1, 2
