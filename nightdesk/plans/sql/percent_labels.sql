-- Print formats of share, votes and electoral votes, newest snapshot.
SELECT DISTINCT id,
       CAST(CAST(round_even(100 * votepct, 0) AS BIGINT) AS VARCHAR) || '%' AS pct_whole,
       CASE WHEN votepct IS NULL THEN NULL
            WHEN round_even(100 * votepct, 1) < 1 THEN '0%'
            WHEN round_even(100 * votepct, 1) = 100 THEN '100%'
            ELSE printf('%.1f', round_even(100 * votepct, 1)) || '%' END AS pct_topline,
       format('{:,}', votecount) AS votes_text,
       CASE WHEN electwon = 0 THEN '-' ELSE CAST(electwon AS VARCHAR) END AS electoral_text
FROM wire_results
WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
