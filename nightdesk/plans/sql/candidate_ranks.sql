-- Rank of every candidate within its race and reporting unit, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
)
SELECT a.id, a.raceid, a.level, a.reportingunitid, a.polid, a.votecount, a.winner,
       CAST(1 + count(b.id) AS INTEGER) AS rank
FROM latest a
LEFT JOIN latest b
  ON a.raceid = b.raceid AND a.level = b.level AND a.reportingunitid = b.reportingunitid
 AND (b.votecount > a.votecount
      OR (b.votecount = a.votecount AND coalesce(b.winner, false) AND NOT coalesce(a.winner, false))
      OR (b.votecount = a.votecount AND coalesce(b.winner, false) = coalesce(a.winner, false) AND b.polid < a.polid))
GROUP BY a.id, a.raceid, a.level, a.reportingunitid, a.polid, a.votecount, a.winner
