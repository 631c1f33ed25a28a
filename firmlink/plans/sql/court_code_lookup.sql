-- Registry rows with the court code of every city row of the same exact
-- name, or the raw court name when there is none or its code is null.
SELECT s.*, coalesce(v.code_ville, s.tribunal) AS tribunal_code
FROM signalitique_info s
LEFT JOIN villes v ON v.ville = s.tribunal
