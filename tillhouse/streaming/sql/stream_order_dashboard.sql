WITH dated AS (
    SELECT *, date_trunc('hour', created) AS own_hour FROM placed_orders WHERE created IS NOT NULL
)
SELECT hour_start, h.orderSrc,
       count(*) FILTER (own_hour = hour_start) AS orders,
       count(DISTINCT userId) FILTER (own_hour = hour_start) AS buyers,
       (sum(realTotalMoney) FILTER (own_hour = hour_start))::DOUBLE AS amount,
       count(*) AS day_orders, count(DISTINCT userId) AS day_buyers, sum(realTotalMoney)::DOUBLE AS day_amount
FROM (SELECT DISTINCT own_hour AS hour_start, orderSrc FROM dated) h
JOIN dated d ON d.orderSrc = h.orderSrc AND own_hour::DATE = hour_start::DATE AND own_hour <= hour_start
GROUP BY ALL
