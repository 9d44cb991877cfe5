SELECT * EXCLUDE (cookie, addr, layout) FROM published_lines SEMI JOIN hits USING (msg_id)
