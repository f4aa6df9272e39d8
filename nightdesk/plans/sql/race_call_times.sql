-- First call of each race, the polid called then, and whether the call later disappeared.
WITH per_snap AS (
    SELECT raceid, snapshot_at, bool_or(coalesce(winner, false)) AS called,
           min(CASE WHEN winner THEN polid END) AS call_polid,
           coalesce(min(CASE WHEN level = 'national' THEN statepostal END), min(statepostal)) AS statepostal,
           coalesce(min(CASE WHEN level = 'national' THEN officename END), min(officename)) AS officename
    FROM wire_results WHERE level IN ('state', 'national')
    GROUP BY raceid, snapshot_at
),
first_call AS (
    SELECT raceid, min(snapshot_at) AS first_called_at FROM per_snap WHERE called GROUP BY raceid
)
SELECT f.raceid, min(p.statepostal) AS statepostal, min(p.officename) AS officename, f.first_called_at,
       min(CASE WHEN p.snapshot_at = f.first_called_at THEN p.call_polid END) AS winner_polid,
       (SELECT count(DISTINCT w.snapshot_at) FROM wire_results w WHERE w.snapshot_at > f.first_called_at)
           > count(*) FILTER (WHERE p.called AND p.snapshot_at > f.first_called_at) AS retracted
FROM first_call f JOIN per_snap p USING (raceid)
GROUP BY f.raceid, f.first_called_at
