-- Incumbents of the state-feed state at state and county level, newest snapshot.
SELECT DISTINCT officename, first, last, party, level, seatname, reportingunitid, reportingunitname, lastupdated
FROM wire_results
WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
  AND statepostal IN (SELECT statepostal FROM counties WHERE county_id_sos IS NOT NULL)
  AND level IN ('state', 'county') AND incumbent
