-- Per fetch round, the expected local feeds that are missing or 100 characters or shorter.
WITH lines AS (SELECT DISTINCT ON (fetched_at, feed, line_no) fetched_at, feed, line_no, line FROM sos_lines),
lengths AS (SELECT fetched_at, feed, sum(octet_length(line) + 1) AS chars FROM lines GROUP BY ALL),
rounds AS (SELECT DISTINCT fetched_at FROM sos_lines),
expected AS (SELECT unnest(['county', 'judicial', 'judicial_district', 'municipal', 'municipal_question', 'school',
                            'school_question']) AS feed),
short AS (
    SELECT r.fetched_at, e.feed
    FROM rounds r CROSS JOIN expected e
    LEFT JOIN lengths l ON l.fetched_at = r.fetched_at AND l.feed = e.feed
    WHERE coalesce(l.chars, 0) <= 100
)
SELECT r.fetched_at, count(s.feed) = 0 AS complete,
       coalesce(list_sort(list(s.feed) FILTER (WHERE s.feed IS NOT NULL)), []) AS short_feeds
FROM rounds r LEFT JOIN short s USING (fetched_at)
GROUP BY r.fetched_at
