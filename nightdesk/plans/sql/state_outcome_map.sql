-- States coloured by called presidential winner, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
      AND officename = 'President' AND level = 'state' AND party IN ('Dem', 'GOP') AND last IS NOT NULL AND last <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY statepostal ORDER BY votecount DESC, winner DESC NULLS LAST, last) AS rn
    FROM latest
),
u AS (
    SELECT statepostal,
           max(CASE WHEN rn = 1 THEN last END) AS l1, max(CASE WHEN rn = 1 THEN votecount END) AS v1,
           max(CASE WHEN rn = 1 THEN votepct END) AS p1, bool_or(rn = 1 AND coalesce(winner, false)) AS c1,
           max(CASE WHEN rn = 2 THEN votecount END) AS v2, max(CASE WHEN rn = 2 THEN votepct END) AS p2,
           count(*) > 1 AS has2, max(votecount) AS mv,
           count(CASE WHEN winner THEN 1 END) AS n_called, max(CASE WHEN winner THEN last END) AS called_last,
           max(CASE WHEN party = 'Dem' THEN last END) AS dem, max(CASE WHEN party = 'GOP' THEN last END) AS gop
    FROM ranked GROUP BY statepostal
),
shapes AS (SELECT DISTINCT id, type, name, arcs FROM boundaries WHERE layer = 'states'),
o AS (
    SELECT u.*, s.name AS state_name, s.electvotes,
           CASE WHEN n_called = 1 THEN called_last ELSE 'no-winner' END AS winner_only
    FROM u LEFT JOIN states s ON s.abbreviation = u.statepostal
)
SELECT coalesce(b.name, o.state_name) AS name, b.type, b.arcs, o.statepostal, o.electvotes,
       CASE WHEN coalesce(mv, 0) = 0 THEN 'no-votes' WHEN has2 AND v1 = v2 THEN 'even' ELSE l1 END AS leader,
       CASE WHEN c1 THEN l1 || '_winner' WHEN coalesce(mv, 0) = 0 THEN 'no-votes'
            WHEN NOT (has2 AND v1 = v2) THEN l1 || '_leader' ELSE 'even' END AS winner_or_leading,
       winner_only,
       p1 - coalesce(p2, 0) AS winner_margin,
       CASE WHEN winner_only = dem THEN '#115E9B' WHEN winner_only = gop THEN '#AE191C'
            WHEN winner_only = 'no-winner' THEN '#CFCFCF' ELSE '#EAEAEA' END AS fill
FROM o LEFT JOIN shapes b ON b.name = o.state_name
