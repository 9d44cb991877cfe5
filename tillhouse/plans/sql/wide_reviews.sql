SELECT msg_id, userId, userName, orderGoodsId, starScore, comments, assetsViedoJSON,
       strftime(instant, '%Y-%m-%d %H:%M:%S') AS createTime, goodsId,
       IF(dim_key IS NULL, '', name) AS goodsName, coalesce(shopId, 0) AS shopId
FROM reviews LEFT JOIN dim_sync ON dim_name = 'goods' AND dim_key::VARCHAR = goodsId
