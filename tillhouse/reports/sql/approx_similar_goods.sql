WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY goodsId) AS size
    FROM (SELECT DISTINCT goodsId, userId FROM hits WHERE goodsId IS NOT NULL AND userId IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.goodsId AS goods_a, b.goodsId AS goods_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.userId = b.userId AND a.goodsId < b.goodsId
GROUP BY a.goodsId, b.goodsId, a.size, b.size
HAVING similarity >= 0.4
