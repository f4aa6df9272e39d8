-- Counties of the state-feed state coloured by the presidential leader, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
      AND statepostal IN (SELECT statepostal FROM counties WHERE county_id_sos IS NOT NULL)
      AND officename = 'President' AND level = 'county' AND party IN ('Dem', 'GOP')
      AND last IS NOT NULL AND last <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reportingunitname ORDER BY votecount DESC, winner DESC NULLS LAST, last)
        AS rn
    FROM latest
),
u AS (
    SELECT reportingunitname,
           max(CASE WHEN rn = 1 THEN last END) AS l1, max(CASE WHEN rn = 1 THEN votecount END) AS v1,
           max(CASE WHEN rn = 1 THEN votepct END) AS p1, bool_or(rn = 1 AND coalesce(winner, false)) AS c1,
           max(CASE WHEN rn = 2 THEN votecount END) AS v2, max(CASE WHEN rn = 2 THEN votepct END) AS p2,
           count(*) > 1 AS has2, max(votecount) AS mv,
           max(CASE WHEN party = 'Dem' THEN last END) AS dem, max(CASE WHEN party = 'GOP' THEN last END) AS gop
    FROM ranked GROUP BY reportingunitname
),
l AS (
    SELECT *, CASE WHEN coalesce(mv, 0) = 0 THEN 'no-votes' WHEN has2 AND v1 = v2 THEN 'even' ELSE l1 END AS leader
    FROM u
),
shapes AS (SELECT DISTINCT id, type, name, arcs FROM boundaries WHERE layer = 'state_counties')
SELECT b.name, b.type, b.arcs, l.reportingunitname AS county, leader,
       CASE WHEN coalesce(mv, 0) = 0 THEN 'no-votes' WHEN has2 AND v1 = v2 THEN 'even'
            WHEN c1 THEN l1 || '_winner' ELSE l1 || '_leader' END AS winner_or_leading,
       p1 - coalesce(p2, 0) AS winner_margin,
       CASE WHEN leader = dem THEN '#115E9B' WHEN leader = gop THEN '#AE191C' WHEN leader = 'no-votes' THEN '#F0F0F0'
            WHEN leader = 'even' THEN '#E7E7E7' ELSE '#EAEAEA' END AS fill
FROM l LEFT JOIN shapes b ON lower(b.name) = lower(l.reportingunitname)
