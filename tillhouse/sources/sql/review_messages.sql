-- Every comment message with its fields, and the reason if it is no review.
SELECT msg_id, received_at, body,
       doc['userId'] AS userId, doc['userName'] AS userName, doc['orderGoodsId'] AS orderGoodsId,
       doc['comments'] AS comments, doc['assetsViedoJSON'] AS assetsViedoJSON, doc['goodsId'] AS goodsId,
       try_cast(regexp_extract(doc['starScore'], '^[+-]?\d+$') AS INTEGER) AS starScore,
       try_cast(regexp_extract(doc['timestamp'], '^[+-]?\d+$') AS BIGINT) AS millis,
       CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) END AS instant,
       CASE WHEN doc IS NULL THEN 'json' WHEN instant IS NULL OR starScore IS NULL THEN 'number' END AS reason
FROM json_messages
WHERE topic = 'comment_events'
