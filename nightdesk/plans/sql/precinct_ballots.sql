-- Every contest on each precinct's ballot, with the leader of the newest complete round.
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
lengths AS (
    SELECT fetched_at, feed, sum(octet_length(line) + 1) AS chars
    FROM (SELECT DISTINCT fetched_at, feed, line_no, line FROM sos_lines) GROUP BY ALL
),
complete_round AS (
    SELECT max(fetched_at) AS fetched_at FROM (
        SELECT r.fetched_at FROM (SELECT DISTINCT fetched_at FROM sos_lines) r
        WHERE NOT EXISTS (
            SELECT 1 FROM (SELECT unnest(['county', 'judicial', 'judicial_district', 'municipal', 'municipal_question',
                                          'school', 'school_question']) AS feed) e
            WHERE coalesce((SELECT l.chars FROM lengths l WHERE l.fetched_at = r.fetched_at AND l.feed = e.feed), 0) <= 100
        )
    )
),
r AS (
    SELECT DISTINCT feed, state, county_id_sos, precinct_id, office_id, seatname, district, cand_order, full_name, suffix, incumbent, party, precinctsreporting, precinctstotal, votecount, votepct, votes_office
    FROM parsed WHERE fetched_at = (SELECT fetched_at FROM complete_round) AND feed <> 'precinct_president'
),
ranked AS (
    SELECT *, count(*) OVER race AS candidates,
           row_number() OVER (race ORDER BY votecount DESC NULLS LAST, cand_order NULLS FIRST, full_name NULLS FIRST) AS rank
    FROM r WINDOW race AS (PARTITION BY feed, county_id_sos, office_id, district, seatname)
),
races AS (
    SELECT feed, county_id_sos, office_id, district, seatname, candidates,
           CASE WHEN votecount > 0 THEN full_name END AS leader, CASE WHEN votecount > 0 THEN votecount END AS leader_votes,
           ltrim(regexp_extract(seatname, 'District ([0-9]+[A-Za-z]*)', 1), '0') AS seat_district,
           ltrim(regexp_extract(seatname, '([0-9]+)(st|nd|rd|th) District Court', 1), '0') AS court
    FROM ranked WHERE rank = 1
)
SELECT p.county_id_sos AS precinct_county, p.precinct_id, p.precinct_name, r.feed, r.county_id_sos, r.office_id, r.district,
       r.seatname, r.candidates, r.leader, r.leader_votes
FROM precincts p JOIN races r ON CASE
    WHEN r.feed IN ('statewide', 'judicial') THEN true
    WHEN r.feed = 'ushouse' THEN r.seat_district = ltrim(p.cong_dist, '0')
    WHEN r.feed = 'legislative' AND contains(r.seatname, 'State Senator')
        THEN r.seat_district = ltrim(rtrim(p.leg_dist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
    WHEN r.feed = 'legislative' THEN r.seat_district = ltrim(p.leg_dist, '0')
    WHEN r.feed = 'judicial_district' THEN r.court = ltrim(p.jud_dist, '0')
    WHEN r.feed = 'county' THEN ltrim(r.county_id_sos, '0') = ltrim(p.county_id_sos, '0')
        AND (NOT coalesce(contains(r.seatname, 'Commissioner District'), false) OR r.seat_district = ltrim(p.cty_com_dist, '0'))
        AND (NOT coalesce(contains(r.seatname, 'Soil and Water'), false) OR r.seat_district = ltrim(p.soil_dist, '0'))
    WHEN r.feed LIKE 'municipal%' THEN ltrim(r.district, '0') = ltrim(p.mcd_fips, '0')
    WHEN r.feed LIKE 'school%' THEN ltrim(r.district, '0') = ltrim(p.school_dist_num, '0') END
