WITH RECURSIVE singles AS (
    SELECT goodsId, list(DISTINCT orderId) AS holders FROM current_lines GROUP BY goodsId HAVING len(holders) >= 3
), grown AS (
    SELECT [goodsId] AS ids, holders FROM singles
    UNION ALL
    SELECT list_append(ids, goodsId), list_intersect(g.holders, s.holders) AS common
    FROM grown g JOIN singles s ON goodsId > ids[-1]
    WHERE len(common) >= 3
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INTEGER AS goods, len(holders) AS baskets,
       NOT EXISTS (SELECT 1 FROM grown o WHERE len(o.ids) > len(g.ids) AND list_has_all(o.ids, g.ids)) AS maximal
FROM grown g
WHERE len(ids) >= 2
