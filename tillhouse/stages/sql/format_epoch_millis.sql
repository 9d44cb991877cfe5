SELECT topic, msg_id, millis, strftime(instant, '%Y-%m-%d %H:%M:%S') AS time_text
FROM (SELECT 'cart_events' AS topic, msg_id, millis, instant FROM cart_adds
      UNION ALL SELECT 'comment_events', msg_id, millis, instant FROM reviews)
