-- The newest snapshot, one row per id.
SELECT DISTINCT * FROM wire_results WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
