-- Called winner of every race, newest snapshot: national rows where the race has them, else state rows.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND level IN ('state', 'national')
),
pick AS (
    SELECT raceid, CASE WHEN bool_or(level = 'national') THEN 'national' ELSE 'state' END AS use_level
    FROM latest GROUP BY raceid
),
rows_ AS (SELECT l.* FROM latest l JOIN pick p ON l.raceid = p.raceid AND l.level = p.use_level)
SELECT raceid, min(statepostal) AS statepostal, min(officename) AS officename, min(seatname) AS seatname,
       CASE WHEN count(DISTINCT CASE WHEN winner THEN polid END) = 1 THEN max(CASE WHEN winner THEN polid END) END
           AS winner_polid,
       CAST(count(DISTINCT CASE WHEN winner THEN polid END) AS INTEGER) AS n_called
FROM rows_ GROUP BY raceid
