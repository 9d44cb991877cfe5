-- The placement is read off at every position at which it could have changed.
WITH moments AS (
    SELECT dim_key AS goodsId, seq FROM dimension_log WHERE dim_name = 'goods'
    UNION
    SELECT g.dim_key, d.seq
    FROM (SELECT DISTINCT dim_key, shopId FROM dimension_log WHERE dim_name = 'goods') g
    JOIN dimension_log d
        ON d.seq > 0 AND (d.dim_name IN ('goods_cats', 'org') OR (d.dim_name = 'shops' AND d.dim_key = g.shopId))
), turns AS (
    SELECT m.*, IF(g.id IS NULL, NULL,
                   {'goodsFirstCatId': c1.dim_key, 'shopId': s.dim_key, 'cityId': o2.dim_key, 'regionId': o1.dim_key}
                ) AS state
    FROM moments m
    LEFT JOIN dimension_versions g
        ON g.dim_name = 'goods' AND g.dim_key = m.goodsId AND m.seq BETWEEN g.seq AND g.last_seq
    LEFT JOIN dimension_versions c3
        ON c3.dim_name = 'goods_cats' AND c3.dim_key = g.goodsCatId AND m.seq BETWEEN c3.seq AND c3.last_seq
    LEFT JOIN dimension_versions c2
        ON c2.dim_name = 'goods_cats' AND c2.id = c3.parentId AND m.seq BETWEEN c2.seq AND c2.last_seq
    LEFT JOIN dimension_versions c1
        ON c1.dim_name = 'goods_cats' AND c1.id = c2.parentId AND m.seq BETWEEN c1.seq AND c1.last_seq
    LEFT JOIN dimension_versions s
        ON s.dim_name = 'shops' AND s.dim_key = g.shopId AND m.seq BETWEEN s.seq AND s.last_seq
    LEFT JOIN dimension_versions o2
        ON o2.dim_name = 'org' AND o2.dim_key = s.areaId AND m.seq BETWEEN o2.seq AND o2.last_seq
    LEFT JOIN dimension_versions o1
        ON o1.dim_name = 'org' AND o1.id = o2.parentId AND m.seq BETWEEN o1.seq AND o1.last_seq
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY m.goodsId ORDER BY m.seq)
)
SELECT goodsId, seq AS valid_from, lead(seq) OVER (PARTITION BY goodsId ORDER BY seq) AS valid_to, state.*
FROM turns
QUALIFY state IS NOT NULL
