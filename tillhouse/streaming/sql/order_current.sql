SELECT DISTINCT * EXCLUDE (seq), seq FROM project_order WHERE seq IN (SELECT seq FROM current_orders)
