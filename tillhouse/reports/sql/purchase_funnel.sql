WITH journeys AS (
    SELECT userId, goodsId, min(instant) AS started, started + INTERVAL 168 HOUR AS deadline
    FROM hits WHERE userId IS NOT NULL AND goodsId IS NOT NULL GROUP BY 1, 2
), with_cart AS (
    SELECT j.*, min(date_trunc('second', instant)) AS added
    FROM journeys j LEFT JOIN cart_adds a ON a.userId = j.userId::VARCHAR AND a.goodsId = j.goodsId::VARCHAR
        AND date_trunc('second', instant) BETWEEN started AND deadline
    GROUP BY ALL
), with_order AS (
    SELECT j.*, count(p.orderId) > 0 AS has_order, bool_or(o.isPay = 1) AS has_payment
    FROM with_cart j
    LEFT JOIN purchases p ON p.userId = j.userId AND p.goodsId = j.goodsId AND p.created BETWEEN added AND deadline
    LEFT JOIN current_orders o ON o.orderId = p.orderId
    GROUP BY ALL
)
SELECT started::DATE AS start_day, count(*) AS viewed, count(added) AS carted, count(*) FILTER (has_order) AS ordered,
       count(*) FILTER (has_payment) AS paid, paid / viewed AS conversion
FROM with_order
GROUP BY 1
