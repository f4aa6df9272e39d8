-- The combined local summary of complete rounds, placed by the city and school lookups, published when keyed counts change.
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
complete AS (
    SELECT r.fetched_at FROM (SELECT DISTINCT fetched_at FROM sos_lines) r
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(['county', 'judicial', 'judicial_district', 'municipal', 'municipal_question',
                                      'school', 'school_question']) AS feed) e
        WHERE coalesce((SELECT l.chars FROM lengths l WHERE l.fetched_at = r.fetched_at AND l.feed = e.feed), 0) <= 100
    )
),
base AS (
    SELECT p.*, CASE feed WHEN 'judicial' THEN 'Supreme and Appeals Court' WHEN 'judicial_district' THEN 'District Court'
                     WHEN 'county' THEN 'County' WHEN 'municipal' THEN 'Local' WHEN 'municipal_question' THEN 'Local'
                     WHEN 'school' THEN 'School' WHEN 'school_question' THEN 'School' END AS officename
    FROM parsed p
    WHERE p.fetched_at IN (SELECT fetched_at FROM complete)
      AND p.feed IN ('judicial', 'judicial_district', 'county', 'municipal', 'municipal_question', 'school',
                     'school_question')
      AND p.full_name IS DISTINCT FROM 'WRITE-IN'
),
city AS (SELECT DISTINCT county_id_sos, fips_code, location_name FROM cities),
school AS (
    SELECT DISTINCT county_id_sos, location_name,
           CASE WHEN location_name = 'NORTHBANK' THEN 'special' ELSE 'num:' || school_dist_num END AS k
    FROM schools
),
matches AS (
    SELECT b.fetched_at, b.feed, b.line_no, c.county_id_sos AS c_county, c.location_name AS c_name
    FROM base b JOIN city c ON b.officename = 'Local' AND c.fips_code = b.district
    UNION ALL
    SELECT b.fetched_at, b.feed, b.line_no, s.county_id_sos, s.location_name
    FROM base b JOIN school s ON b.officename = 'School'
     AND s.k = CASE WHEN contains(b.seatname, '(SSD #1)') THEN 'special' ELSE 'num:' || b.district END
),
chosen AS (
    SELECT m.fetched_at, m.feed, m.line_no, m.c_county, m.c_name,
           row_number() OVER (PARTITION BY m.fetched_at, m.feed, m.line_no
                              ORDER BY (m.c_county IS NOT DISTINCT FROM b.county_id_sos) DESC, m.c_county, m.c_name) AS rn
    FROM matches m JOIN base b USING (fetched_at, feed, line_no)
),
rows_ AS (
    SELECT b.fetched_at AS version, b.officename, coalesce(c.c_county, b.county_id_sos) AS county_id_sos, b.office_id,
           b.seatname, b.district, b.full_name, b.suffix, b.incumbent, b.party, b.precinctsreporting, b.precinctstotal,
           b.votecount, b.votepct, b.votes_office, c.c_name AS location_name,
           CASE WHEN b.precinctstotal <> 0 AND b.precinctsreporting IS NOT NULL
                THEN ((200 * b.precinctsreporting + b.precinctstotal) // (2 * b.precinctstotal)) / 100.0 END
               AS precinctsreportingpct,
           b.fetched_at AS lastupdated
    FROM base b LEFT JOIN (SELECT * FROM chosen WHERE rn = 1) c USING (fetched_at, feed, line_no)
),
valid AS (SELECT DISTINCT version FROM rows_ WHERE officename = 'Supreme and Appeals Court'),
keyed AS (SELECT DISTINCT version, officename, office_id, county_id_sos, district, full_name, votecount, precinctsreporting FROM rows_),
seq AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM valid),
published AS (
    SELECT s.version FROM seq s
    WHERE s.prev IS NULL
       OR EXISTS (SELECT * EXCLUDE (version) FROM keyed a WHERE a.version = s.version
                  EXCEPT SELECT * EXCLUDE (version) FROM keyed b WHERE b.version = s.prev)
       OR EXISTS (SELECT * EXCLUDE (version) FROM keyed b WHERE b.version = s.prev
                  EXCEPT SELECT * EXCLUDE (version) FROM keyed a WHERE a.version = s.version)
)
SELECT r.* FROM rows_ r JOIN published USING (version)
