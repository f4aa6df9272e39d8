-- Seats per party per chamber: called winners of the newest snapshot plus holdovers.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
      AND officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House') AND level = 'state'
),
wins AS (SELECT officename AS chamber, party, count(*) AS winners FROM latest WHERE winner GROUP BY ALL),
times AS (SELECT officename AS chamber, max(lastupdated) AS last_updated FROM latest GROUP BY ALL),
held AS (SELECT DISTINCT chamber, party, idle_seats FROM holdovers),
rows_ AS (
    SELECT h.chamber, h.party, coalesce(w.winners, 0) AS winners, h.idle_seats
    FROM held h LEFT JOIN wins w USING (chamber, party)
    UNION ALL
    SELECT w.chamber, w.party, w.winners, 0 FROM wins w WHERE w.chamber NOT IN (SELECT chamber FROM held)
)
SELECT r.chamber, r.party, CAST(r.winners AS BIGINT) AS winners, CAST(r.idle_seats AS BIGINT) AS idle_seats,
       CAST(r.winners + r.idle_seats AS BIGINT) AS total, t.last_updated
FROM rows_ r LEFT JOIN times t USING (chamber)
