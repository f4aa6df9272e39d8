-- Presidential margin of each state now and in 2016, and whether the state changed hands.
WITH rows_ AS (
    SELECT DISTINCT ON (id) * FROM wire_results
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM wire_results) AND officename = 'President' AND level = 'state'
),
now_ AS (
    SELECT statepostal,
           (coalesce(sum(votecount) FILTER (party = 'Dem'), 0) - coalesce(sum(votecount) FILTER (party = 'GOP'), 0))
               / nullif(sum(votecount), 0) AS margin_now,
           CASE WHEN count(*) FILTER (winner) = 1 THEN max(party) FILTER (winner) END AS called_for
    FROM rows_ GROUP BY statepostal
),
both_ AS (
    SELECT abbreviation AS statepostal, name, electvotes,
           (popular_vote_2016_dem - popular_vote_2016_gop) / nullif(popular_vote_2016_total, 0) AS margin_2016, margin_now,
           CASE WHEN electoral_vote_2016_dem > electoral_vote_2016_gop THEN 'Dem'
                WHEN electoral_vote_2016_dem < electoral_vote_2016_gop THEN 'GOP' END AS held_by, called_for
    FROM states LEFT JOIN now_ ON statepostal = abbreviation
)
SELECT statepostal, name, electvotes, margin_2016, margin_now, margin_now - margin_2016 AS swing, held_by, called_for,
       held_by <> called_for AS flipped FROM both_
