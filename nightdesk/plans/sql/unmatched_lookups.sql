-- Rows of the newest complete round whose lookup enrichment finds no match, per feed, lookup and key.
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
r AS (SELECT * FROM parsed WHERE fetched_at = (SELECT fetched_at FROM complete_round)),
misses AS (
    SELECT feed, 'cities' AS lookup, coalesce(district, '') AS lookup_key FROM r
    WHERE feed IN ('municipal', 'municipal_question')
      AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.fips_code = r.district)
    UNION ALL
    SELECT feed, 'schools', coalesce(district, '') FROM r
    WHERE feed IN ('school', 'school_question')
      AND NOT EXISTS (SELECT 1 FROM schools s
                      WHERE CASE WHEN s.location_name = 'NORTHBANK' THEN 'special' ELSE 'num:' || s.school_dist_num END
                          = CASE WHEN contains(r.seatname, '(SSD #1)') THEN 'special' ELSE 'num:' || r.district END)
    UNION ALL
    SELECT feed, 'questions', coalesce(county_id_sos, '') || '|' || coalesce(office_id, '') || '|' || coalesce(district, '') FROM r
    WHERE feed = 'municipal_question'
      AND NOT EXISTS (SELECT 1 FROM questions x WHERE x.county_id_sos = r.county_id_sos AND x.mcd_fips = r.district
                                                  AND x.office_id = r.office_id)
    UNION ALL
    SELECT feed, 'questions', coalesce(office_id, '') || '|' || coalesce(district, '') FROM r
    WHERE feed = 'school_question'
      AND NOT EXISTS (SELECT 1 FROM questions x WHERE x.school_dist_num = r.district AND x.office_id = r.office_id)
    UNION ALL
    SELECT feed, 'precincts', coalesce(county_id_sos, '') || '|' || coalesce(precinct_id, '') FROM r
    WHERE feed = 'precinct_president'
      AND NOT EXISTS (SELECT 1 FROM precincts p WHERE p.county_id_sos = r.county_id_sos
                                                 AND p.precinct_id = r.precinct_id)
)
SELECT feed, lookup, lookup_key, count(*) AS rows FROM misses GROUP BY feed, lookup, lookup_key
