WITH sold AS (
    SELECT goodsFirstCatId, goodsId, last(goodsName ORDER BY ogId) AS goodsName, sum(goodsNum)::BIGINT AS units,
           sum(value)::DOUBLE AS amount
    FROM sold_lines GROUP BY 1, 2
)
SELECT goodsFirstCatId,
       (row_number() OVER (PARTITION BY goodsFirstCatId ORDER BY units DESC, goodsId))::INTEGER AS sales_rank,
       goodsId, goodsName, units, amount, units / nullif(sum(units) OVER (PARTITION BY goodsFirstCatId), 0) AS unit_share
FROM sold
QUALIFY sales_rank <= 10
