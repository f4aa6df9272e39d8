-- Printed label of every distinct (name, incumbent, party).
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
)
SELECT full_name, incumbent, party,
       CASE full_name WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' ELSE full_name END
       || CASE WHEN incumbent = 'True' THEN ' (i)' ELSE '' END
       || CASE WHEN party IS NULL OR party IN ('WI', 'NP') THEN '' WHEN party IN ('DFL', 'Dem') THEN ' - D'
               WHEN party IN ('R', 'GOP') THEN ' - R' ELSE ' - ' || party END AS label
FROM (SELECT DISTINCT full_name, incumbent, party FROM parsed WHERE full_name IS NOT NULL)
