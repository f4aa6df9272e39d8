-- The newest snapshot with counts, shares and calls zeroed and a fixed pre-election time.
SELECT DISTINCT snapshot_at, id, raceid, officename, seatname, statepostal, statename, level, fipscode, reportingunitid,
       reportingunitname, first, last, party, polid, incumbent, uncontested, CAST(0 AS BIGINT) AS votecount,
       CAST(0 AS DOUBLE) AS votepct, false AS winner, CAST(0 AS BIGINT) AS electwon, CAST(0 AS BIGINT) AS precinctsreporting,
       precinctstotal, CAST(0 AS DOUBLE) AS precinctsreportingpct, TIMESTAMPTZ '2026-10-30 12:00:00+00' AS lastupdated
FROM wire_results WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
