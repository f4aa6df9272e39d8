-- Published President and U.S. Senate results of the state-feed state at state and county level, when changed.
WITH proj AS (
    SELECT DISTINCT snapshot_at AS version, officename, statepostal, first, last, party, uncontested, votecount, votepct,
           winner, level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname, fipscode, incumbent,
           reportingunitid, reportingunitname, lastupdated
    FROM wire_results
    WHERE statepostal IN (SELECT statepostal FROM counties WHERE county_id_sos IS NOT NULL)
      AND level IN ('state', 'county') AND officename IN ('President', 'U.S. Senate')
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
