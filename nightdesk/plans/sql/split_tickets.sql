-- County results for President beside those for U.S. Senate: leading parties and the gap between the Dem shares.
WITH r AS (
    SELECT DISTINCT ON (id) * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND level = 'county' AND officename IN ('President', 'U.S. Senate')
),
ranked AS (
    SELECT *, CASE WHEN officename = 'President' THEN '' ELSE raceid END AS race,
           rank() OVER (PARTITION BY officename, race, reportingunitid ORDER BY votecount DESC) AS place
    FROM r
),
sums AS (
    SELECT officename, race, reportingunitid, min(statepostal) AS statepostal, min(reportingunitname) AS county,
           CAST(sum(votecount) AS BIGINT) AS votes, coalesce(sum(votecount) FILTER (party = 'Dem'), 0) AS dem,
           CASE WHEN max(votecount) > 0 AND count(*) FILTER (place = 1) = 1 THEN max(party) FILTER (place = 1) END AS lead
    FROM ranked GROUP BY ALL
)
SELECT s.race AS raceid, reportingunitid, s.statepostal, s.county, p.votes AS president_votes, s.votes AS senate_votes,
       p.lead AS president_party, s.lead AS senate_party, p.lead <> s.lead AS split,
       s.dem / nullif(s.votes, 0) - p.dem / nullif(p.votes, 0) AS dem_gap
FROM sums s JOIN sums p USING (reportingunitid) WHERE s.officename = 'U.S. Senate' AND p.officename = 'President'
