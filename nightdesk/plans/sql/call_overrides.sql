-- Calls cleared (the default), no manual winners, newest snapshot.
SELECT DISTINCT id, last, false AS winner, false AS manual_winner,
       CASE WHEN coalesce(winner, false) THEN 0 ELSE electwon END AS electwon
FROM wire_results
WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
