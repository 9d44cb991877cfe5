SELECT msg_id, make_timestamp(epoch_us(received_at)) AS received_at, body, topic
FROM (SELECT *, 'cart_events' AS topic FROM cart_events
      UNION ALL SELECT *, 'comment_events' FROM comment_events
      UNION ALL SELECT *, 'access_log' FROM access_log)
