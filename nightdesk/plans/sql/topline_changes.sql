-- Presidential totals at every snapshot, counted anew from the whole snapshot, where they differ from the one before.
WITH rows_ AS (
    SELECT DISTINCT snapshot_at, id, polid, votecount, electwon, winner FROM wire_results
    WHERE officename = 'President' AND level = 'state'
),
steps AS (SELECT * FROM (SELECT DISTINCT snapshot_at FROM wire_results), (SELECT DISTINCT polid FROM rows_)),
totals AS (
    SELECT snapshot_at, polid, CAST(coalesce(sum(votecount), 0) AS BIGINT) AS votes,
           CAST(coalesce(sum(electwon), 0) AS BIGINT) AS electoral_votes, count(CASE WHEN winner THEN 1 END) AS states
    FROM steps LEFT JOIN rows_ USING (snapshot_at, polid) GROUP BY ALL
),
moves AS (
    SELECT snapshot_at, polid, votes - lag(votes, 1, 0) OVER w AS votes_change,
           electoral_votes - lag(electoral_votes, 1, 0) OVER w AS electoral_votes_change,
           states - lag(states, 1, 0) OVER w AS states_change, votes, electoral_votes, states
    FROM totals WINDOW w AS (PARTITION BY polid ORDER BY snapshot_at)
)
SELECT * FROM moves WHERE votes_change <> 0 OR electoral_votes_change <> 0 OR states_change <> 0
