-- Heading, subhead and open-seat line of every school board race.
-- Lines are decoded as Latin-1 (each byte is its own code point) and split into the 16 fields.
WITH parsed AS (
    SELECT fetched_at, feed, line_no,
           nullif(p[1], '') AS state, nullif(p[2], '') AS county_id_sos, nullif(p[3], '') AS precinct_id,
           nullif(p[4], '') AS office_id, nullif(p[5], '') AS seatname, nullif(p[6], '') AS district,
           nullif(p[7], '') AS cand_order, nullif(p[8], '') AS full_name, nullif(p[9], '') AS suffix,
           nullif(p[10], '') AS incumbent, nullif(p[11], '') AS party,
           CASE WHEN regexp_matches(trim(p[12]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[12]) AS BIGINT) END AS precinctsreporting,
           CASE WHEN regexp_matches(trim(p[13]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[13]) AS BIGINT) END AS precinctstotal,
           CASE WHEN regexp_matches(trim(p[14]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[14]) AS BIGINT) END AS votecount,
           TRY_CAST(trim(p[15]) AS DOUBLE) / 100 AS votepct,
           TRY_CAST(trim(p[15]) AS DOUBLE) AS votepct_100,
           CASE WHEN regexp_matches(trim(p[16]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[16]) AS BIGINT) END AS votes_office
    FROM (
        SELECT fetched_at, feed, line_no, string_split(list_aggregate(list_transform(range(0, octet_length(line)), lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), 'string_agg', ''), ';') AS p
        FROM (SELECT DISTINCT fetched_at, feed, line_no, line FROM sos_lines)
    )
    WHERE len(p) = 16
),
names AS (
    SELECT CASE WHEN location_name = 'NORTHBANK' THEN 'special' ELSE 'num:' || school_dist_num END AS k,
           min(location_name) AS location_name
    FROM schools GROUP BY ALL
),
pairs AS (SELECT DISTINCT district, seatname FROM parsed WHERE feed = 'school'),
parts AS (
    SELECT p.*, n.location_name,
           CASE WHEN contains(p.seatname, ' (') THEN split_part(p.seatname, ' (', 1) ELSE p.seatname END AS seat
    FROM pairs p
    LEFT JOIN names n ON n.k = CASE WHEN contains(p.seatname, '(SSD #1)') THEN 'special' ELSE 'num:' || p.district END
)
SELECT district, seatname, upper(location_name) AS heading,
       CASE WHEN seat = 'School Board Member' THEN ''
            WHEN seat = 'School Board Member at Large' THEN 'AT LARGE'
            WHEN seat = 'Special Election for School Board Member' THEN 'SPECIAL'
            ELSE trim(regexp_replace(upper(replace(replace(seat, 'School Board Member', ''), 'Special Election for ',
                                                   'SPECIAL:')), ' +', ' ', 'g')) END AS subhead,
       CASE WHEN regexp_matches(seatname, '\(Elect (\d+)\)$')
            THEN 'Open seats: ' || regexp_extract(seatname, '\(Elect (\d+)\)$', 1) ELSE '' END AS open_seats
FROM parts
