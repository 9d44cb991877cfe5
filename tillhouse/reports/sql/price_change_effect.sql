WITH repriced AS (
    SELECT seq, dim_key, shopPrice AS new_price,
           lag(IF(deleted, NULL, shopPrice)) OVER (PARTITION BY dim_key ORDER BY seq) AS old_price
    FROM dimension_log WHERE dim_name = 'goods'
    QUALIFY NOT deleted AND old_price <> new_price
)
SELECT p.seq, dim_key AS goodsId, c.committed AS changed_at, old_price, new_price,
       coalesce(sum(goodsNum) FILTER (l.committed < c.committed), 0)::BIGINT AS units_before,
       coalesce(sum(goodsNum) FILTER (l.committed >= c.committed), 0)::BIGINT AS units_after
FROM repriced p JOIN log_changes c USING (seq)
LEFT JOIN placed_lines l ON l.goodsId = dim_key
    AND l.committed >= c.committed - INTERVAL 72 HOUR AND l.committed < c.committed + INTERVAL 72 HOUR
GROUP BY 1, 2, 3, 4, 5
