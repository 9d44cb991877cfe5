SELECT * EXCLUDE (seq, id, last_seq)
FROM dimension_versions
WHERE (SELECT coalesce(max(seq), 0) FROM log_records WHERE committed <= '2024-02-26') BETWEEN seq AND last_seq
