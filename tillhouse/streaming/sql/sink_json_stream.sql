SELECT msg_id,
       '{' || concat_ws(',',
           '"assetsViedoJSON":' || to_json(assetsViedoJSON), '"comments":' || to_json(comments),
           '"createTime":' || to_json(createTime), '"goodsId":' || to_json(goodsId),
           '"goodsName":' || to_json(goodsName), '"orderGoodsId":' || to_json(orderGoodsId),
           '"shopId":' || shopId, '"starScore":' || starScore,
           '"userId":' || to_json(userId), '"userName":' || to_json(userName)) || '}' AS message
FROM wide_reviews
