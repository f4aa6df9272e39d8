-- Topline text: presidential totals and four chamber tallies with their last update times (US Central).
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
),
balance AS (
    SELECT r.chamber, r.party, r.winners + r.idle_seats AS total FROM rows_ r
),
sections AS (
    SELECT * FROM (VALUES ('U.S. Senate', 'U.S. SENATE'), ('U.S. House', 'U.S. HOUSE'), ('State Senate', 'STATE SENATE'),
                          ('State House', 'STATE HOUSE')) AS s(chamber, section)
),
nat AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND officename = 'President' AND level = 'national'
),
cands AS (
    SELECT *, row_number() OVER (ORDER BY CASE WHEN party = 'Dem' THEN 0 ELSE 1 END, polid) - 1 AS idx
    FROM nat WHERE party IN ('Dem', 'GOP')
),
lines AS (
    SELECT 'PRESIDENT' AS section, 1 AS line_no, 'Last updated by AP: ' || strftime(timezone('America/Chicago', t), '%b ') || lpad(CAST(day(timezone('America/Chicago', t)) AS VARCHAR), 2, ' ') || strftime(timezone('America/Chicago', t), ', %I:%M %p') AS line
    FROM (SELECT max(lastupdated) AS t FROM nat) WHERE t IS NOT NULL
    UNION ALL
    SELECT 'PRESIDENT', 2 + idx * 4 + k, CASE k WHEN 0 THEN last || ':'
        WHEN 1 THEN 'Electoral votes: ' || CAST(electwon AS VARCHAR)
        WHEN 2 THEN 'Popular votes: ' || format('{:,}', votecount)
        ELSE 'Popular pct: ' || CASE WHEN votepct IS NULL THEN NULL
                                     WHEN round_even(100 * votepct, 1) < 1 THEN '0%'
                                     WHEN round_even(100 * votepct, 1) = 100 THEN '100%'
                                     ELSE printf('%.1f', round_even(100 * votepct, 1)) || '%' END END
    FROM cands, (SELECT unnest([0, 1, 2, 3]) AS k)
    UNION ALL
    SELECT s.section, 1, 'Last updated by AP: ' || strftime(timezone('America/Chicago', t), '%b ') || lpad(CAST(day(timezone('America/Chicago', t)) AS VARCHAR), 2, ' ') || strftime(timezone('America/Chicago', t), ', %I:%M %p')
    FROM sections s JOIN (SELECT chamber, last_updated AS t FROM times) tm USING (chamber)
    UNION ALL
    SELECT s.section, 1 + row_number() OVER (PARTITION BY b.chamber ORDER BY b.party), b.party || ': ' || CAST(b.total AS VARCHAR)
    FROM balance b JOIN sections s USING (chamber)
    UNION ALL
    SELECT s.section, 2, 'No winners called yet'
    FROM sections s WHERE s.chamber NOT IN (SELECT chamber FROM balance)
)
SELECT section, CAST(line_no AS INTEGER) AS line_no, line FROM lines
