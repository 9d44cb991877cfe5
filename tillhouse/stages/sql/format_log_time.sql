SELECT msg_id, logged AS requestTime, strftime(instant, '%Y-%m-%d %H:%M:%S') AS requestDateTime FROM hits
