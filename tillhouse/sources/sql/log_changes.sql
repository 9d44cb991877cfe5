-- The sound inserts, updates and deletes, each position once.
SELECT DISTINCT ON (seq) * FROM log_records WHERE sound AND event_type IN ('insert', 'update', 'delete')
