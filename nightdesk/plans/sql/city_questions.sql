-- City ballot questions in the regional counties with their text, Yes before No.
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
        FROM (SELECT DISTINCT fetched_at, feed, line_no, line FROM sos_lines WHERE feed = 'municipal_question') GROUP BY fetched_at
    ) WHERE c > 100
),
rows_ AS (SELECT * FROM parsed WHERE feed = 'municipal_question' AND fetched_at = (SELECT f FROM rnd)
          AND contains(seatname, 'QUESTION')),
placed AS (
    SELECT r.*, c.county_id_sos AS c_county, c.fips_code, regexp_replace(c.location_name, '^City of ', '') AS place
    FROM rows_ r JOIN (SELECT DISTINCT county_id_sos, fips_code, location_name FROM cities) c ON c.fips_code = r.district
    WHERE c.county_id_sos IN (SELECT county_id_sos FROM region)
),
q AS (SELECT DISTINCT county_id_sos, office_id, mcd_fips, question_num, question_title, question_body FROM questions),
joined AS (
    SELECT DISTINCT p.office_id, p.seatname, p.district, p.full_name, p.votecount, p.votepct_100,
           p.precinctsreporting, p.precinctstotal, p.place AS location_name, q.question_num, q.question_title,
           q.question_body
    FROM placed p LEFT JOIN q ON q.county_id_sos = p.c_county AND q.mcd_fips = p.fips_code AND q.office_id = p.office_id
)
SELECT CAST(row_number() OVER (ORDER BY location_name NULLS FIRST, office_id NULLS FIRST, district NULLS FIRST, full_name DESC NULLS LAST) AS INTEGER) AS row_no, office_id, seatname, district, full_name, votecount, votepct_100, precinctsreporting, precinctstotal, location_name, question_num, question_title, question_body FROM joined
