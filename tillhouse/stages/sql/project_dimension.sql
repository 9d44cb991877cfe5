SELECT * EXCLUDE (deleted, msg_id) FROM dimension_records WHERE msg_id IS NULL AND NOT deleted
