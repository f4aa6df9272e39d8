-- Rows added, removed or changed between consecutive snapshots.
WITH snaps AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_snapshot_at
    FROM (SELECT DISTINCT snapshot_at FROM wire_results)
),
rows_ AS (SELECT DISTINCT snapshot_at, id, votecount, votepct, winner, precinctsreporting FROM wire_results),
pairs AS (
    SELECT s.snapshot_at, coalesce(cur.id, old.id) AS id, cur.id AS cur_id, old.id AS old_id,
           cur.votecount, cur.winner,
           cur.votecount IS NOT DISTINCT FROM old.votecount AND cur.votepct IS NOT DISTINCT FROM old.votepct
           AND cur.winner IS NOT DISTINCT FROM old.winner
           AND cur.precinctsreporting IS NOT DISTINCT FROM old.precinctsreporting AS same
    FROM snaps s
    JOIN (SELECT * FROM rows_) cur ON cur.snapshot_at = s.snapshot_at
    FULL OUTER JOIN (SELECT r.*, s2.snapshot_at AS next_at FROM rows_ r JOIN snaps s2 ON s2.prev_snapshot_at = r.snapshot_at) old
      ON old.next_at = s.snapshot_at AND old.id = cur.id
    WHERE s.prev_snapshot_at IS NOT NULL
)
SELECT snapshot_at, id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN cur_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       votecount, winner
FROM pairs WHERE snapshot_at IS NOT NULL AND (old_id IS NULL OR cur_id IS NULL OR NOT same)
