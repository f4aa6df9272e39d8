-- Contested races of the newest complete round, trailing write-ins removed.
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
rows_ AS (SELECT * FROM parsed WHERE fetched_at = (SELECT fetched_at FROM complete_round) AND feed <> 'precinct_president'),
r1 AS (
    SELECT *, row_number() OVER (PARTITION BY feed, county_id_sos, office_id, district
                                 ORDER BY votecount DESC NULLS LAST, cand_order, full_name) AS r
    FROM rows_
),
kept AS (SELECT * FROM r1 WHERE NOT (full_name IS NOT DISTINCT FROM 'WRITE-IN' AND r > 1)),
counted AS (SELECT *, count(*) OVER (PARTITION BY feed, county_id_sos, office_id, district) AS n FROM kept),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY feed, county_id_sos, office_id, district
                                      ORDER BY votecount DESC NULLS LAST, cand_order, full_name) AS INTEGER) AS rank
    FROM counted WHERE n > 1
)
SELECT feed, county_id_sos, office_id, district, rank, full_name, cand_order, votecount FROM ranked
