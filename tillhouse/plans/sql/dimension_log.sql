-- The snapshots at position 0 and every change since.
SELECT *, 0::BIGINT AS seq, false AS deleted FROM dim_bootstrap
UNION
SELECT * EXCLUDE (msg_id) FROM dimension_records WHERE msg_id IS NULL
