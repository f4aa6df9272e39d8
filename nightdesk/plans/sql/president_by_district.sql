-- The presidential vote of precincts added up to five types of district; votes without a district have a null one.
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
r AS (
    SELECT DISTINCT state, county_id_sos, precinct_id, office_id, seatname, district, cand_order, full_name, suffix, incumbent, party, precinctsreporting, precinctstotal, votecount, votepct, votes_office
    FROM parsed WHERE feed = 'precinct_president' AND fetched_at = (
        SELECT max(fetched_at) FROM lengths WHERE feed = 'precinct_president' AND chars > 100)
),
placed AS (
    SELECT r.*, cong_dist, leg_dist, mcd_fips, school_dist_num, coalesce(r.county_id_sos, '') || '|' || coalesce(r.precinct_id, '') AS precinct
    FROM r LEFT JOIN (SELECT DISTINCT ON (county_id_sos, precinct_id) * FROM precincts) p USING (county_id_sos, precinct_id)
),
each AS (
    SELECT 'congressional' AS district_type, nullif(trim(cong_dist), '') AS district, * FROM placed
    UNION ALL SELECT 'state_house', nullif(trim(leg_dist), ''), * FROM placed
    UNION ALL SELECT 'state_senate', nullif(regexp_replace(trim(leg_dist), '[A-Za-z]+$', ''), ''), * FROM placed
    UNION ALL SELECT 'municipality', nullif(trim(mcd_fips), ''), * FROM placed
    UNION ALL SELECT 'school', nullif(trim(school_dist_num), ''), * FROM placed
),
sums AS (
    SELECT district_type, district, full_name, party, CAST(sum(coalesce(votecount, 0)) AS BIGINT) AS votecount,
           count(DISTINCT precinct) AS precincts, count(DISTINCT precinct) FILTER (precinctsreporting > 0) AS reporting
    FROM each GROUP BY ALL
)
SELECT district_type, district, full_name, party, votecount,
       votecount / nullif(sum(votecount) OVER (PARTITION BY district_type, district), 0) AS share, precincts, reporting
FROM sums
