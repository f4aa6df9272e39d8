-- US Central print label of every distinct update time.
WITH t AS (SELECT lastupdated, timezone('America/Chicago', lastupdated) AS c FROM (SELECT DISTINCT lastupdated FROM wire_results))
SELECT lastupdated, strftime(c, '%b ') || lpad(CAST(day(c) AS VARCHAR), 2, ' ') || strftime(c, ', %I:%M %p') AS label
FROM t
