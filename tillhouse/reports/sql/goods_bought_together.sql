WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY goodsId) AS support FROM (SELECT DISTINCT orderId, goodsId FROM current_lines)
)
SELECT a.goodsId, (row_number() OVER (PARTITION BY a.goodsId ORDER BY count(*) DESC, b.goodsId))::INTEGER AS pair_rank,
       b.goodsId AS other_goodsId, count(*) AS together, count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / (SELECT count(DISTINCT orderId) FROM members)) AS lift
FROM members a JOIN members b ON a.orderId = b.orderId AND a.goodsId <> b.goodsId
GROUP BY a.goodsId, b.goodsId, a.support, b.support
HAVING count(*) >= 2
QUALIFY pair_rank <= 5
