SELECT * EXCLUDE (msg_id) FROM checked_records WHERE msg_id IS NULL
