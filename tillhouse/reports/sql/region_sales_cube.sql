SELECT week_start, regionId, orderSrc, count(DISTINCT orderId) AS orders, count(DISTINCT userId) AS buyers,
       count(DISTINCT nullif(shopId, 0)) AS shops, sum(goodsNum)::BIGINT AS units, sum(value)::DOUBLE AS amount
FROM sold_lines JOIN (SELECT *, date_trunc('week', created)::DATE AS week_start FROM current_orders) USING (orderId)
WHERE isPay = 1 AND dataFlag <> -1 AND created IS NOT NULL
GROUP BY CUBE (week_start, regionId, orderSrc)
HAVING count(*) > 0
