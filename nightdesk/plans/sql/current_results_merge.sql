-- Current results after merging every snapshot: per id the row with the latest update, later snapshot on ties.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdated DESC, snapshot_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM wire_results)
) WHERE rn = 1
