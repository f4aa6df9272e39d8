-- Presidential table by state with electoral votes and a total row, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND officename = 'President' AND level = 'state'
),
per_state AS (
    SELECT coalesce(s.name, max(l.statename)) AS state, l.statepostal, max(l.precinctsreportingpct) AS pr,
           max(CASE WHEN party = 'Dem' THEN electwon END) AS a_e, max(CASE WHEN party = 'GOP' THEN electwon END) AS b_e,
           max(CASE WHEN party = 'Dem' THEN votecount END) AS a_v, max(CASE WHEN party = 'Dem' THEN votepct END) AS a_s,
           max(CASE WHEN party = 'GOP' THEN votecount END) AS b_v, max(CASE WHEN party = 'GOP' THEN votepct END) AS b_s,
           0 AS is_total
    FROM latest l LEFT JOIN states s ON s.abbreviation = l.statepostal
    GROUP BY l.statepostal, s.name
),
rows_ AS (
    SELECT * FROM per_state
    UNION ALL
    SELECT 'Total', NULL, NULL, coalesce(sum(a_e), 0), coalesce(sum(b_e), 0), sum(a_v), NULL, sum(b_v), NULL, 1
    FROM per_state
)
SELECT CAST(row_number() OVER (ORDER BY is_total, state, statepostal) AS INTEGER) AS row_no, state,
       CAST(CAST(round_even(100 * pr, 0) AS BIGINT) AS VARCHAR) || '%' AS precinct_pct,
       CASE WHEN is_total = 1 THEN CAST(a_e AS VARCHAR) WHEN coalesce(a_e, 0) = 0 THEN '-' ELSE CAST(a_e AS VARCHAR) END
           AS a_electoral,
       CASE WHEN is_total = 1 THEN CAST(b_e AS VARCHAR) WHEN coalesce(b_e, 0) = 0 THEN '-' ELSE CAST(b_e AS VARCHAR) END
           AS b_electoral,
       format('{:,}', CAST(a_v AS BIGINT)) AS a_votes,
       CAST(CAST(round_even(100 * a_s, 0) AS BIGINT) AS VARCHAR) || '%' AS a_pct,
       format('{:,}', CAST(b_v AS BIGINT)) AS b_votes,
       CAST(CAST(round_even(100 * b_s, 0) AS BIGINT) AS VARCHAR) || '%' AS b_pct
FROM rows_
