-- Published statewide down-ballot projections: the first non-empty snapshot and each whose row set changed.
WITH proj AS (
    SELECT DISTINCT snapshot_at AS version, officename, statepostal, first, last, party, uncontested, votecount, votepct,
           electwon AS electvotes, winner, level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname,
           fipscode, incumbent, reportingunitid, reportingunitname, lastupdated
    FROM wire_results
    WHERE level = 'state' AND officename NOT LIKE '%U.S. House%' AND officename NOT IN ('U.S. Senate', 'President')
),
seq AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM (SELECT DISTINCT version FROM proj)),
published AS (
    SELECT s.version FROM seq s
    WHERE s.prev IS NULL
       OR EXISTS (SELECT * EXCLUDE (version) FROM proj a WHERE a.version = s.version
                  EXCEPT SELECT * EXCLUDE (version) FROM proj b WHERE b.version = s.prev)
       OR EXISTS (SELECT * EXCLUDE (version) FROM proj b WHERE b.version = s.prev
                  EXCEPT SELECT * EXCLUDE (version) FROM proj a WHERE a.version = s.version)
)
SELECT p.* FROM proj p JOIN published USING (version)
