-- Shape checks per snapshot.
WITH rows_ AS (SELECT DISTINCT * FROM wire_results)
SELECT snapshot_at, count(*) AS rows, bool_or(level = 'national') AS has_national, bool_or(level = 'state') AS has_state,
       count(CASE WHEN votepct IS NULL OR votepct < 0 OR votepct > 1 OR isnan(votepct) THEN 1 END) AS bad_pct,
       count(*) > 0 AND bool_or(level = 'national') AS valid
FROM rows_ GROUP BY snapshot_at
