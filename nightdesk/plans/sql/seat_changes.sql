-- Seats gained and lost by party at every snapshot, counted anew from the whole snapshot each time.
WITH snapshots AS (SELECT DISTINCT snapshot_at FROM wire_results),
steps AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS before FROM snapshots),
held AS (
    SELECT DISTINCT snapshot_at, officename AS chamber, party, raceid FROM wire_results
    WHERE officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House') AND level = 'state' AND winner
),
moves AS (
    SELECT s.snapshot_at, h.chamber, h.party, 1 AS gained, 0 AS lost FROM steps s JOIN held h USING (snapshot_at)
    WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.snapshot_at = s.before AND b.chamber = h.chamber AND b.party = h.party
                                             AND b.raceid = h.raceid)
    UNION ALL
    SELECT s.snapshot_at, h.chamber, h.party, 0, 1 FROM steps s JOIN held h ON h.snapshot_at = s.before
    WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.snapshot_at = s.snapshot_at AND b.chamber = h.chamber AND b.party = h.party
                                             AND b.raceid = h.raceid)
),
called AS (SELECT snapshot_at, chamber, party, count(*) AS called FROM held GROUP BY ALL),
sums AS (
    SELECT snapshot_at, chamber, party, CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(lost) AS BIGINT) AS lost
    FROM moves GROUP BY ALL
)
SELECT s.*, coalesce(called, 0) AS called, coalesce(called, 0) + coalesce(idle_seats, 0) AS total
FROM sums s LEFT JOIN called USING (snapshot_at, chamber, party) LEFT JOIN holdovers USING (chamber, party)
