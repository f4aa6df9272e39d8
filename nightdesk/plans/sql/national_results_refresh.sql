-- Published national/state projections: the first valid snapshot and each whose row set differs from the previous valid one.
WITH proj AS (
    SELECT DISTINCT snapshot_at AS version, officename, statepostal, first, last, party, uncontested, votecount, votepct,
           electwon AS electvotes, winner, level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname,
           fipscode, lastupdated
    FROM wire_results
    WHERE level IN ('state', 'national') AND officename NOT LIKE '%Court%'
),
valid AS (SELECT version FROM proj GROUP BY version HAVING bool_or(level = 'national')),
seq AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM valid),
published AS (
    SELECT s.version FROM seq s
    WHERE s.prev IS NULL
       OR EXISTS (SELECT * EXCLUDE (version) FROM proj a WHERE a.version = s.version
                  EXCEPT SELECT * EXCLUDE (version) FROM proj b WHERE b.version = s.prev)
       OR EXISTS (SELECT * EXCLUDE (version) FROM proj b WHERE b.version = s.prev
                  EXCEPT SELECT * EXCLUDE (version) FROM proj a WHERE a.version = s.version)
)
SELECT p.* FROM proj p JOIN published USING (version)
