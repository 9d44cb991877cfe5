WITH levels AS (
    SELECT list_filter([goodsFirstCatId, goodsSecondCatId, goodsThirdCatId], lambda id: id IS NOT NULL) AS ids,
           goodsFirstCatId, goodsSecondCatId, goodsThirdCatId, count(*) AS lines, count(DISTINCT orderId) AS orders,
           sum(goodsNum)::BIGINT AS units, sum(value)::DOUBLE AS amount
    FROM sold_lines GROUP BY ROLLUP (goodsFirstCatId, goodsSecondCatId, goodsThirdCatId) HAVING count(*) > 0
)
SELECT len(l.ids)::INTEGER AS depth, l.* EXCLUDE (ids), l.amount / nullif(p.amount, 0) AS parent_share
FROM levels l LEFT JOIN levels p ON len(l.ids) > 0 AND p.ids = array_pop_back(l.ids)
