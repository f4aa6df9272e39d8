-- Precincts reporting per state and snapshot from the presidential county units.
WITH units AS (
    SELECT snapshot_at, statepostal, reportingunitid, max(precinctsreporting) AS r, max(precinctstotal) AS t
    FROM wire_results WHERE officename = 'President' AND level = 'county'
    GROUP BY ALL
)
SELECT snapshot_at, statepostal, count(*) AS units, CAST(sum(r) AS BIGINT) AS reporting,
       CAST(sum(t) AS BIGINT) AS total,
       CASE WHEN sum(t) <> 0 THEN CAST(sum(r) AS DOUBLE) / sum(t) END AS pct
FROM units GROUP BY snapshot_at, statepostal
