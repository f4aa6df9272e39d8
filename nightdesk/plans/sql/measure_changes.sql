-- Result keys whose counts changed between consecutive fetch rounds, or that came or went.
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
rounds AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev FROM (SELECT DISTINCT fetched_at FROM sos_lines)),
k AS (
    SELECT fetched_at, feed, office_id, county_id_sos, precinct_id, district, cand_order,
           max(votecount) AS v, max(precinctsreporting) AS r
    FROM parsed GROUP BY ALL
),
pairs AS (
    SELECT coalesce(n.fetched_at, o.next_at) AS fetched_at,
           coalesce(n.feed, o.feed) AS feed, coalesce(n.office_id, o.office_id) AS office_id,
           CASE WHEN n.fetched_at IS NOT NULL THEN n.county_id_sos ELSE o.county_id_sos END AS county_id_sos,
           CASE WHEN n.fetched_at IS NOT NULL THEN n.precinct_id ELSE o.precinct_id END AS precinct_id,
           CASE WHEN n.fetched_at IS NOT NULL THEN n.district ELSE o.district END AS district,
           CASE WHEN n.fetched_at IS NOT NULL THEN n.cand_order ELSE o.cand_order END AS cand_order,
           o.fetched_at IS NOT NULL AS had, n.fetched_at IS NOT NULL AS has,
           o.v AS old_votecount, n.v AS new_votecount, o.r AS old_precinctsreporting, n.r AS new_precinctsreporting
    FROM (SELECT k.*, rd.prev FROM k JOIN rounds rd USING (fetched_at) WHERE rd.prev IS NOT NULL) n
    FULL OUTER JOIN (SELECT k.*, rd.fetched_at AS next_at FROM k JOIN rounds rd ON rd.prev = k.fetched_at) o
      ON o.next_at = n.fetched_at AND o.feed IS NOT DISTINCT FROM n.feed AND o.office_id IS NOT DISTINCT FROM n.office_id
     AND o.county_id_sos IS NOT DISTINCT FROM n.county_id_sos AND o.precinct_id IS NOT DISTINCT FROM n.precinct_id
     AND o.district IS NOT DISTINCT FROM n.district AND o.cand_order IS NOT DISTINCT FROM n.cand_order
)
SELECT fetched_at, feed, office_id, county_id_sos, precinct_id, district, cand_order,
       CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change,
       old_votecount, new_votecount, old_precinctsreporting, new_precinctsreporting
FROM pairs
WHERE NOT had OR NOT has OR old_votecount IS DISTINCT FROM new_votecount
   OR old_precinctsreporting IS DISTINCT FROM new_precinctsreporting
