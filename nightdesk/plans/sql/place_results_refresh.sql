-- One place's local races in the wire shape, published per round when keyed counts change.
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
place AS (
    SELECT regexp_replace(regexp_replace(location_name, '^City of ', ''), ' Twp$', '') AS p
    FROM cities ORDER BY fips_code, location_name LIMIT 1
),
rows_ AS (
    SELECT fetched_at AS version, 'Local' AS officename, state AS statepostal, full_name, '' AS party, votecount,
           votepct, false AS winner, 'local' AS level, precinctsreporting, precinctstotal,
           CASE WHEN precinctstotal <> 0 AND precinctsreporting IS NOT NULL
                THEN ((200 * precinctsreporting + precinctstotal) // (2 * precinctstotal)) / 100.0 END
               AS precinctsreportingpct,
           seatname, CAST(NULL AS VARCHAR) AS fipscode, county_id_sos, fetched_at AS lastupdated, party AS party_orig
    FROM parsed
    WHERE feed IN ('municipal', 'municipal_question') AND contains(seatname, '(' || (SELECT p FROM place) || ')')
),
valid AS (SELECT DISTINCT version FROM rows_),
keyed AS (SELECT DISTINCT version, seatname, full_name, votecount, precinctsreporting FROM rows_),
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
