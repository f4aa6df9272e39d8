-- Whether each snapshot's distinct rows differ from the preceding snapshot's, in any column or in the counts.
WITH s AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_snapshot_at
    FROM (SELECT DISTINCT snapshot_at FROM wire_results)
),
r AS (SELECT DISTINCT * FROM wire_results),
c AS (SELECT DISTINCT snapshot_at, id, votecount, precinctsreporting FROM wire_results),
diff AS (
    SELECT s.snapshot_at, count(*) AS n FROM s
    JOIN (SELECT * FROM r) a ON a.snapshot_at = s.snapshot_at
    ANTI JOIN (SELECT * FROM r) b ON b.snapshot_at = s.prev_snapshot_at AND b.id = a.id
        AND b.raceid IS NOT DISTINCT FROM a.raceid AND b.officename IS NOT DISTINCT FROM a.officename
        AND b.seatname IS NOT DISTINCT FROM a.seatname AND b.statepostal IS NOT DISTINCT FROM a.statepostal
        AND b.statename IS NOT DISTINCT FROM a.statename AND b.level IS NOT DISTINCT FROM a.level
        AND b.fipscode IS NOT DISTINCT FROM a.fipscode AND b.reportingunitid IS NOT DISTINCT FROM a.reportingunitid
        AND b.reportingunitname IS NOT DISTINCT FROM a.reportingunitname AND b.first IS NOT DISTINCT FROM a.first
        AND b.last IS NOT DISTINCT FROM a.last AND b.party IS NOT DISTINCT FROM a.party
        AND b.polid IS NOT DISTINCT FROM a.polid AND b.incumbent IS NOT DISTINCT FROM a.incumbent
        AND b.uncontested IS NOT DISTINCT FROM a.uncontested AND b.votecount IS NOT DISTINCT FROM a.votecount
        AND b.votepct IS NOT DISTINCT FROM a.votepct AND b.winner IS NOT DISTINCT FROM a.winner
        AND b.electwon IS NOT DISTINCT FROM a.electwon
        AND b.precinctsreporting IS NOT DISTINCT FROM a.precinctsreporting
        AND b.precinctstotal IS NOT DISTINCT FROM a.precinctstotal
        AND b.precinctsreportingpct IS NOT DISTINCT FROM a.precinctsreportingpct
        AND b.lastupdated IS NOT DISTINCT FROM a.lastupdated
    GROUP BY s.snapshot_at
),
sizes AS (SELECT snapshot_at, count(*) AS n FROM r GROUP BY snapshot_at),
cdiff AS (
    SELECT s.snapshot_at, count(*) AS n FROM s
    JOIN c a ON a.snapshot_at = s.snapshot_at
    ANTI JOIN c b ON b.snapshot_at = s.prev_snapshot_at AND b.id = a.id
        AND b.votecount IS NOT DISTINCT FROM a.votecount
        AND b.precinctsreporting IS NOT DISTINCT FROM a.precinctsreporting
    GROUP BY s.snapshot_at
)
SELECT s.snapshot_at, s.prev_snapshot_at,
       s.prev_snapshot_at IS NULL OR coalesce(d.n, 0) > 0 OR cur.n <> prev.n AS changed,
       s.prev_snapshot_at IS NULL OR coalesce(cd.n, 0) > 0 OR cur.n <> prev.n AS counts_changed
FROM s
LEFT JOIN diff d ON d.snapshot_at = s.snapshot_at
LEFT JOIN cdiff cd ON cd.snapshot_at = s.snapshot_at
LEFT JOIN sizes cur ON cur.snapshot_at = s.snapshot_at
LEFT JOIN sizes prev ON prev.snapshot_at = s.prev_snapshot_at
