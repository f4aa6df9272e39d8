-- Every snapshot, one row per (snapshot_at, id).
SELECT DISTINCT * FROM wire_results
