WITH turns AS (
    SELECT *, IF(deleted, NULL, {'name': name, 'shop': shopId, 'category': goodsCatId, 'price': shopPrice}) AS state
    FROM dimension_log WHERE dim_name = 'goods'
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY dim_key ORDER BY seq)
), bounded AS (
    SELECT *, lead(seq) OVER (PARTITION BY dim_key ORDER BY seq) AS valid_to FROM turns
)
SELECT dim_key AS goodsId, (row_number() OVER (PARTITION BY dim_key ORDER BY seq))::INTEGER AS version,
       seq AS valid_from, valid_to, name AS goodsName, shopId, goodsCatId, shopPrice
FROM bounded
WHERE NOT deleted
