WITH referred AS (
    SELECT DISTINCT userId, instant, lower(referer_host) AS site FROM hits WHERE site <> 'www.mall.example'
)
SELECT orderId, o.userId, realTotalMoney::DOUBLE AS realTotalMoney, count(site) AS touches,
       first(site ORDER BY instant, site) AS first_host, first(site ORDER BY instant DESC, site) AS last_host
FROM placed_orders o
LEFT JOIN referred r ON r.userId = o.userId AND instant BETWEEN created - INTERVAL 168 HOUR AND created
WHERE created IS NOT NULL
GROUP BY 1, 2, 3
