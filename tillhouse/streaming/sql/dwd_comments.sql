SELECT * EXCLUDE (msg_id) FROM wide_reviews
