-- Leader's margin (share of the unit total) and its band, every race and unit of the newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raceid, level, reportingunitid ORDER BY votecount DESC, polid) AS rn,
           sum(votecount) OVER (PARTITION BY raceid, level, reportingunitid) AS total
    FROM latest
),
u AS (
    SELECT raceid, level, reportingunitid, max(total) AS total,
           max(CASE WHEN rn = 1 THEN polid END) AS leader_polid,
           max(CASE WHEN rn = 1 THEN votecount END) AS v1,
           coalesce(max(CASE WHEN rn = 2 THEN votecount END), 0) AS v2
    FROM ranked GROUP BY raceid, level, reportingunitid
),
m AS (
    SELECT *, CASE WHEN total <> 0 THEN CAST(v1 AS DOUBLE) / total - CAST(v2 AS DOUBLE) / total END AS margin FROM u
)
SELECT raceid, level, reportingunitid, leader_polid, margin,
       CASE WHEN total = 0 THEN 'no-votes' WHEN margin <= 0 THEN 'even' WHEN margin < 0.10 THEN 'narrow'
            WHEN margin < 0.25 THEN 'mid' ELSE 'wide' END AS band
FROM m
