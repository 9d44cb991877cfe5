SELECT * FROM review_messages WHERE reason IS NULL
