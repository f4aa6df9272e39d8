-- Called seats per party and chamber at every snapshot.
SELECT snapshot_at, officename AS chamber, party, count(DISTINCT raceid) AS called
FROM wire_results
WHERE officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House') AND level = 'state' AND winner
GROUP BY ALL
