SELECT * FROM cart_messages WHERE reason IS NULL
