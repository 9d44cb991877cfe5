WITH cuts AS (
    SELECT committed, max(max(seq)) OVER (ORDER BY committed) AS cut FROM log_records GROUP BY committed
), found AS (
    SELECT a.*, c1.id IS NOT NULL AND o1.id IS NOT NULL AS complete, g.shopPrice,
           g.name AS goodsName, c3.name AS goodsCat3, c2.name AS goodsCat2, c1.name AS goodsCat1,
           s.id AS shopId, s.name AS shopName, o1.id AS shopProvinceId, o1.name AS shopProvinceName,
           o2.id AS shopCityId, o2.name AS shopCityName,
           coalesce(province, '') AS clientProvince, coalesce(city, '') AS clientCity
    FROM (SELECT *, coalesce(cut, 0) AS cut_seq FROM cart_adds ASOF LEFT JOIN cuts ON instant >= committed) a
    LEFT JOIN client_places USING (ip)
    LEFT JOIN dimension_versions g
        ON g.dim_name = 'goods' AND g.id = a.goodsId AND cut_seq BETWEEN g.seq AND g.last_seq
    LEFT JOIN dimension_versions c3
        ON c3.dim_name = 'goods_cats' AND c3.dim_key = g.goodsCatId AND cut_seq BETWEEN c3.seq AND c3.last_seq
    LEFT JOIN dimension_versions c2
        ON c2.dim_name = 'goods_cats' AND c2.id = c3.parentId AND cut_seq BETWEEN c2.seq AND c2.last_seq
    LEFT JOIN dimension_versions c1
        ON c1.dim_name = 'goods_cats' AND c1.id = c2.parentId AND cut_seq BETWEEN c1.seq AND c1.last_seq
    LEFT JOIN dimension_versions s
        ON s.dim_name = 'shops' AND s.dim_key = g.shopId AND cut_seq BETWEEN s.seq AND s.last_seq
    LEFT JOIN dimension_versions o2
        ON o2.dim_name = 'org' AND o2.dim_key = s.areaId AND cut_seq BETWEEN o2.seq AND o2.last_seq
    LEFT JOIN dimension_versions o1
        ON o1.dim_name = 'org' AND o1.id = o2.parentId AND cut_seq BETWEEN o1.seq AND o1.last_seq
)
SELECT msg_id, instant::DATE AS add_day, cut_seq, goodsId, userId, count, guid,
       strftime(instant, '%Y-%m-%d %H:%M:%S') AS addTime, ip, IF(complete, shopPrice, 0) AS goodsPrice,
       IF(complete, COLUMNS('^(goodsName|goodsCat.|shop(Id|Name|Province.*|City.*)|client.*)$'), '') AS '\1'
FROM found
