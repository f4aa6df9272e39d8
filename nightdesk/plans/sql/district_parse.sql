-- District label, number and suffix of every distinct wire seat name.
SELECT seatname,
       CASE WHEN regexp_matches(seatname, '(District) (\d+)([A-z]*)')
            THEN regexp_extract(seatname, '(District) (\d+)([A-z]*)', 0) ELSE seatname END AS district_label,
       CASE WHEN regexp_matches(seatname, '(District) (\d+)([A-z]*)')
            THEN CAST(regexp_extract(seatname, '(District) (\d+)([A-z]*)', 2) AS INTEGER) END AS district_num,
       CASE WHEN regexp_matches(seatname, '(District) (\d+)([A-z]*)')
            THEN regexp_extract(seatname, '(District) (\d+)([A-z]*)', 3) END AS district_suffix
FROM (SELECT DISTINCT seatname FROM wire_results WHERE seatname IS NOT NULL)
