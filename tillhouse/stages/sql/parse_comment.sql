SELECT msg_id, userId, userName, orderGoodsId, starScore, comments, assetsViedoJSON, goodsId, millis AS timestamp
FROM reviews
