-- Votes of the wire beside those of the state feed, by office, district and party.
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
newest AS (SELECT feed, max(fetched_at) AS fetched_at FROM lengths WHERE chars > 100 GROUP BY feed),
feed_rows AS (
    SELECT CASE WHEN seatname = 'U.S. Senator' THEN 'U.S. Senate' WHEN feed = 'ushouse' THEN 'U.S. House'
                WHEN feed = 'legislative' AND seatname LIKE 'State Senator%' THEN 'State Senate'
                WHEN feed = 'legislative' AND seatname LIKE 'State Representative%' THEN 'State House' END AS officename,
           seatname, party, votecount
    FROM (SELECT DISTINCT feed, state, county_id_sos, precinct_id, office_id, seatname, district, cand_order, full_name, suffix, incumbent, party, precinctsreporting, precinctstotal, votecount, votepct, votes_office
          FROM parsed JOIN newest USING (feed, fetched_at))
),
wire_rows AS (
    SELECT DISTINCT ON (id) officename, seatname, party, votecount FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND level = 'state'
      AND officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House')
      AND statepostal IN (SELECT statepostal FROM counties WHERE county_id_sos IS NOT NULL)
),
all_rows AS (
    SELECT 'wire' AS source, * FROM wire_rows UNION ALL SELECT 'feed', * FROM feed_rows WHERE officename IS NOT NULL
),
sums AS (
    SELECT officename, ltrim(coalesce(regexp_extract(seatname, 'District ([0-9]+[A-Za-z]*)', 1), ''), '0') AS district,
           CASE WHEN party IN ('Dem', 'DFL') THEN 'Dem' WHEN party IN ('GOP', 'R') THEN 'GOP' ELSE 'Other' END AS party,
           CAST(sum(coalesce(votecount, 0)) FILTER (source = 'wire') AS BIGINT) AS wire_votes,
           CAST(sum(coalesce(votecount, 0)) FILTER (source = 'feed') AS BIGINT) AS feed_votes
    FROM all_rows GROUP BY ALL
)
SELECT *, CASE WHEN wire_votes > feed_votes THEN 'wire' WHEN wire_votes < feed_votes THEN 'feed'
               WHEN wire_votes = feed_votes THEN 'equal' END AS ahead FROM sums
