-- Top-level row of the presidential Dem candidate, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
),
name AS (SELECT min(last) AS l FROM latest WHERE officename = 'President' AND party = 'Dem')
SELECT id, officename, level, reportingunitid, votecount, votepct
FROM latest, name
WHERE last = name.l
ORDER BY CASE level WHEN 'national' THEN 0 WHEN 'state' THEN 1 WHEN 'county' THEN 2 ELSE 3 END, raceid,
         reportingunitid
LIMIT 1
