-- District races numbered by district number, then suffix, within state and office.
WITH races AS (
    SELECT raceid, min(statepostal) AS statepostal, min(officename) AS officename, min(seatname) AS seatname
    FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results)
      AND level = 'state' AND officename IN ('U.S. House', 'State Senate', 'State House')
    GROUP BY raceid
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(seatname, 'District (\d+)([A-Za-z]*)')
                THEN CAST(regexp_extract(seatname, 'District (\d+)([A-Za-z]*)', 1) AS INTEGER) END AS district_num,
           CASE WHEN regexp_matches(seatname, 'District (\d+)([A-Za-z]*)')
                THEN regexp_extract(seatname, 'District (\d+)([A-Za-z]*)', 2) END AS district_suffix
    FROM races
)
SELECT raceid, statepostal, officename, seatname, district_num, district_suffix,
       CAST(row_number() OVER (PARTITION BY statepostal, officename
                               ORDER BY district_num ASC NULLS LAST, district_suffix ASC NULLS FIRST, raceid) AS INTEGER)
           AS row_no
FROM parsed
