-- Every cart message with its fields, and the reason if it is no cart add.
SELECT msg_id, received_at, body,
       doc['goodsId'] AS goodsId, doc['userId'] AS userId, doc['guid'] AS guid, doc['ip'] AS ip,
       try_cast(regexp_extract(doc['count'], '^[+-]?\d+$') AS INTEGER) AS count,
       try_cast(regexp_extract(doc['addTime'], '^[+-]?\d+$') AS BIGINT) AS millis,
       CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) END AS instant,
       CASE WHEN doc IS NULL THEN 'json'
            WHEN instant IS NULL OR (count IS NULL AND doc['count'] IS NOT NULL) THEN 'number' END AS reason
FROM json_messages
WHERE topic = 'cart_events'
