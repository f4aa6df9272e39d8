-- Snapshots whose newest update time is older than one already seen.
WITH s AS (SELECT snapshot_at, max(lastupdated) AS max_lastupdated FROM wire_results GROUP BY snapshot_at)
SELECT a.snapshot_at, a.max_lastupdated,
       coalesce(a.max_lastupdated < (SELECT max(b.max_lastupdated) FROM s b WHERE b.snapshot_at < a.snapshot_at), false)
           AS late
FROM s a
