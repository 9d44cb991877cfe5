WITH activity AS (
    SELECT goodsId::VARCHAR AS id, 1 AS viewed FROM hits
    UNION ALL BY NAME SELECT goodsId AS id, 1 AS added FROM cart_adds
    UNION ALL BY NAME SELECT goodsId::VARCHAR AS id, goodsNum, value FROM current_lines
    UNION ALL BY NAME SELECT goodsId AS id, starScore FROM reviews WHERE starScore BETWEEN 1 AND 5
)
SELECT s.dim_key AS shopId, s.name AS shopName, count(DISTINCT g.dim_key) AS goods, count(viewed) AS views,
       count(added) AS cart_adds, coalesce(sum(goodsNum), 0)::BIGINT AS units,
       coalesce(sum(value), 0)::DOUBLE AS amount, count(starScore) AS reviews, avg(starScore) AS avg_stars
FROM dim_sync s
LEFT JOIN dim_sync g ON g.dim_name = 'goods' AND g.shopId = s.dim_key
LEFT JOIN activity ON id = g.dim_key::VARCHAR
WHERE s.dim_name = 'shops'
GROUP BY 1, 2
