-- President county table of the state-feed state, with a total row, newest snapshot.
WITH latest AS (
    SELECT DISTINCT * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
      AND statepostal IN (SELECT statepostal FROM counties WHERE county_id_sos IS NOT NULL)
      AND officename = 'President' AND fipscode IS NOT NULL
),
units AS (
    SELECT fipscode, reportingunitname, precinctsreportingpct,
           max(CASE WHEN party = 'Dem' THEN votecount END) AS a_votes,
           max(CASE WHEN party = 'Dem' THEN votepct END) AS a_share,
           max(CASE WHEN party = 'GOP' THEN votecount END) AS b_votes,
           max(CASE WHEN party = 'GOP' THEN votepct END) AS b_share,
           0 AS is_total
    FROM latest GROUP BY fipscode, reportingunitname, precinctsreportingpct
),
rows_ AS (
    SELECT * FROM units
    UNION ALL
    SELECT NULL, 'Total', NULL, sum(a_votes), NULL, sum(b_votes), NULL, 1 FROM units
)
SELECT CAST(row_number() OVER (ORDER BY is_total, reportingunitname, fipscode, precinctsreportingpct) AS INTEGER)
           AS row_no,
       reportingunitname AS county,
       CAST(CAST(round_even(100 * precinctsreportingpct, 0) AS BIGINT) AS VARCHAR) || '%' AS precinct_pct,
       format('{:,}', CAST(a_votes AS BIGINT)) AS a_votes,
       CAST(CAST(round_even(100 * a_share, 0) AS BIGINT) AS VARCHAR) || '%' AS a_pct,
       format('{:,}', CAST(b_votes AS BIGINT)) AS b_votes,
       CAST(CAST(round_even(100 * b_share, 0) AS BIGINT) AS VARCHAR) || '%' AS b_pct
FROM rows_
