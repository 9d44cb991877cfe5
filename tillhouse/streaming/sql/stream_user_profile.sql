WITH sent AS (
    SELECT userId, instant, 'cart' AS kind FROM cart_adds UNION ALL SELECT userId, instant, 'review' FROM reviews
), own_events AS (
    SELECT userId, instant, IF(goodsId IS NULL, 'hit', 'view') AS kind, NULL AS paid FROM hits WHERE userId IS NOT NULL
    UNION ALL
    SELECT userId::BIGINT, date_trunc('second', instant), kind, NULL
    FROM sent WHERE regexp_full_match(userId, '[1-9]\d{0,17}')
    UNION ALL
    SELECT userId, created, 'order', IF(isPay = 1, realTotalMoney, NULL) FROM current_orders
)
SELECT userId, min(instant) AS first_seen, max(instant) AS last_seen, count(DISTINCT instant::DATE) AS active_days,
       count(*) FILTER (kind = 'view') AS goods_views, count(*) FILTER (kind = 'cart') AS cart_adds,
       count(*) FILTER (kind = 'review') AS reviews, count(*) FILTER (kind = 'order') AS orders,
       coalesce(sum(paid), 0)::DOUBLE AS paid_amount
FROM own_events
GROUP BY userId
