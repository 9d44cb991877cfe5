SELECT * EXCLUDE (seq) FROM project_order WHERE seq IN (SELECT seq FROM change_log WHERE event_type = 'insert')
