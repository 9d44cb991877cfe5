SELECT msg_id, goodsId, userId, count, guid, millis AS addTime, ip FROM cart_adds
