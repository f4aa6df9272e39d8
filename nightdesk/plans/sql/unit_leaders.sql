-- Leader, runner-up, margins and status of every race and reporting unit, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raceid, level, reportingunitid ORDER BY votecount DESC, polid) AS rn,
           max(votecount) OVER (PARTITION BY raceid, level, reportingunitid) AS top_votes
    FROM latest
),
l AS (SELECT * FROM ranked WHERE rn = 1),
r AS (SELECT * FROM ranked WHERE rn = 2)
SELECT l.raceid, l.level, l.reportingunitid, l.polid AS leader, r.polid AS runner_up,
       l.votecount AS leader_votes, l.votecount - coalesce(r.votecount, 0) AS margin_votes,
       l.votepct - r.votepct AS margin_pct,
       CASE WHEN l.top_votes = 0 THEN 'no-votes'
            WHEN r.polid IS NOT NULL AND l.votecount = r.votecount THEN 'even'
            WHEN l.winner THEN 'called' ELSE 'leading' END AS status
FROM l LEFT JOIN r USING (raceid, level, reportingunitid)
