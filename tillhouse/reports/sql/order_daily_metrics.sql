SELECT created::DATE AS order_day, orderSrc, payType, count(*) AS orders, count(DISTINCT userId) AS buyers,
       sum(realTotalMoney)::DOUBLE AS amount, avg(realTotalMoney) AS avg_amount,
       count(*) FILTER (isPay = 1) AS paid_orders, sum(IF(isPay = 1, realTotalMoney, 0))::DOUBLE AS paid_amount,
       count(*) FILTER (isRefund = 1) AS refunded_orders,
       sum(IF(isRefund = 1, realTotalMoney, 0))::DOUBLE AS refunded_amount
FROM current_orders
WHERE dataFlag <> -1
GROUP BY 1, 2, 3
