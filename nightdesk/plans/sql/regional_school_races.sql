-- School board races in the regional counties, placed by the school lookup with the special-district rule.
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
region AS (SELECT DISTINCT county_id_sos FROM counties WHERE county_id_sos IS NOT NULL ORDER BY county_id_sos LIMIT 7),
rnd AS (
    SELECT max(fetched_at) AS f FROM (
        SELECT fetched_at, sum(octet_length(line) + 1) AS c
        FROM (SELECT DISTINCT fetched_at, feed, line_no, line FROM sos_lines WHERE feed = 'school') GROUP BY fetched_at
    ) WHERE c > 100
),
rows_ AS (SELECT * FROM parsed WHERE feed = 'school' AND fetched_at = (SELECT f FROM rnd) AND NOT coalesce(contains(seatname, 'QUESTION'), false)),
placed AS (
    SELECT DISTINCT r.office_id, r.seatname, r.district, r.cand_order, r.full_name, r.suffix, r.incumbent, r.party,
           r.precinctsreporting, r.precinctstotal, r.votecount, r.votepct_100, r.votes_office, s.location_name
    FROM rows_ r JOIN schools s ON CASE WHEN s.location_name = 'NORTHBANK' THEN 'special' ELSE 'num:' || s.school_dist_num END = CASE WHEN contains(r.seatname, '(SSD #1)') THEN 'special' ELSE 'num:' || r.district END
    WHERE s.county_id_sos IN (SELECT county_id_sos FROM region)
)
SELECT CAST(row_number() OVER (ORDER BY location_name NULLS FIRST, office_id NULLS FIRST, district NULLS FIRST, votecount DESC NULLS LAST, cand_order NULLS FIRST, full_name NULLS FIRST) AS INTEGER) AS row_no, office_id, seatname, district, cand_order, full_name, suffix, incumbent, party, precinctsreporting, precinctstotal, votecount, votepct_100, votes_office, location_name FROM placed
