-- Text stamps of every snapshot and fetch-round time, in UTC.
WITH t AS (
    SELECT DISTINCT 'wire' AS source, snapshot_at AS ts FROM wire_results
    UNION
    SELECT DISTINCT 'state_feed', fetched_at FROM sos_lines
)
SELECT source, ts,
       strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS compact,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') AS iso,
       strftime(timezone('UTC', ts), '%Y%m%d-%H-%M') AS bundle,
       strftime(timezone('UTC', ts), '%m%d%y_%H%M') AS listing
FROM t
