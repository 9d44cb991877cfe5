SELECT clientProvince, shopProvinceId, count(*) AS adds, count(DISTINCT nullif(guid, '')) AS devices,
       sum(IF(count > 0, count, 0))::BIGINT AS units, sum(IF(count > 0, count * goodsPrice, 0)) AS cart_value,
       count(*) / sum(count(*)) OVER (PARTITION BY clientProvince) AS add_share
FROM dwd_cart
GROUP BY 1, 2
