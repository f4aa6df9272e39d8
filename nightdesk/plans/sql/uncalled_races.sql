-- Contests without a call at every snapshot, with the votes still expected and whether the runner-up can catch up.
WITH w AS (SELECT DISTINCT ON (snapshot_at, id) * FROM wire_results WHERE level IN ('state', 'county')),
ranked AS (
    SELECT *, row_number() OVER (c ORDER BY votecount DESC, polid) AS rank, count(*) OVER c AS candidates,
           max(winner::INTEGER) OVER c AS called, min(officename) OVER c AS office, min(seatname) OVER c AS seat
    FROM w WHERE level = 'state' WINDOW c AS (PARTITION BY snapshot_at, raceid, statepostal)
),
contests AS (
    SELECT a.snapshot_at, a.raceid, a.statepostal, a.office AS officename, a.seat AS seatname, a.polid AS leader, b.polid AS runner_up,
           a.votecount - b.votecount AS margin
    FROM ranked a JOIN ranked b USING (snapshot_at, raceid, statepostal)
    WHERE a.rank = 1 AND b.rank = 2 AND a.called = 0
),
units AS (
    SELECT snapshot_at, raceid, statepostal, level, reportingunitid, sum(votecount) AS v, max(precinctsreporting) AS r,
           greatest(max(precinctstotal) - max(precinctsreporting), 0) AS missing
    FROM w GROUP BY ALL
),
chosen AS (
    SELECT * FROM units u WHERE level = 'county' OR NOT EXISTS (
        SELECT 1 FROM units c WHERE c.level = 'county' AND c.snapshot_at = u.snapshot_at AND c.raceid = u.raceid
                                AND c.statepostal = u.statepostal)
),
rated AS (
    SELECT *, CASE WHEN r > 0 THEN v / r
                   ELSE sum(v) OVER c / nullif(sum(r) OVER c, 0) END AS rate
    FROM chosen WINDOW c AS (PARTITION BY snapshot_at, raceid, statepostal)
),
expected AS (SELECT snapshot_at, raceid, statepostal, sum(missing * rate) AS outstanding FROM rated GROUP BY ALL)
SELECT c.*, outstanding, (1 + margin / nullif(outstanding, 0)) / 2 AS needed_share,
       outstanding IS NULL OR outstanding >= margin AS open
FROM contests c JOIN expected USING (snapshot_at, raceid, statepostal)
