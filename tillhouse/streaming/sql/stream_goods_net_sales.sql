SELECT goodsId, count(*) AS lines, sum(goodsNum)::BIGINT AS units, sum(value)::DOUBLE AS amount
FROM current_lines
GROUP BY goodsId
