SELECT DISTINCT goodsId, userId, count, guid, instant AS added_at, ip FROM cart_adds
