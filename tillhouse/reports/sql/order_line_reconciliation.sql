SELECT orderId,
       CASE WHEN o.seq IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
            WHEN abs(worth - o.goodsMoney) >= 0.01 THEN 'amount' END AS problem,
       coalesce(n, 0) AS lines, worth::DOUBLE AS line_money, o.goodsMoney::DOUBLE AS goodsMoney
FROM current_orders o
FULL JOIN (SELECT orderId, count(*) AS n, sum(value) AS worth FROM current_lines GROUP BY orderId) USING (orderId)
WHERE problem IS NOT NULL
