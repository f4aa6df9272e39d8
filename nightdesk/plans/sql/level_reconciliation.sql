-- State-level count against the sum of county rows per candidate, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
),
s AS (SELECT raceid, polid, statepostal, max(votecount) AS state_votes FROM latest WHERE level = 'state' GROUP BY ALL),
c AS (SELECT raceid, polid, statepostal, sum(votecount) AS county_votes, count(*) AS n_counties
      FROM latest WHERE level = 'county' GROUP BY ALL)
SELECT raceid, polid, statepostal, state_votes, CAST(county_votes AS BIGINT) AS county_votes, n_counties,
       CAST(state_votes - county_votes AS BIGINT) AS diff
FROM s JOIN c USING (raceid, polid, statepostal)
