-- Rows whose vote count fell from one snapshot to the next.
WITH snaps AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_snapshot_at
    FROM (SELECT DISTINCT snapshot_at FROM wire_results)
),
rows_ AS (SELECT DISTINCT snapshot_at, id, votecount FROM wire_results)
SELECT s.snapshot_at, s.prev_snapshot_at, cur.id, old.votecount AS prev_votecount, cur.votecount
FROM snaps s
JOIN rows_ cur ON cur.snapshot_at = s.snapshot_at
JOIN rows_ old ON old.snapshot_at = s.prev_snapshot_at AND old.id = cur.id
WHERE cur.votecount < old.votecount
