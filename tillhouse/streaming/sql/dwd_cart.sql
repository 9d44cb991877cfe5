SELECT goodsId, userId, count, guid, strftime(instant, '%Y-%m-%d %H:%M:%S') AS addTime, ip,
       d.* EXCLUDE (msg_id, complete),
       IF(complete, coalesce(province, ''), '') AS clientProvince, IF(complete, coalesce(city, ''), '') AS clientCity
FROM cart_adds JOIN lookup_all_or_nothing d USING (msg_id) LEFT JOIN client_places USING (ip)
