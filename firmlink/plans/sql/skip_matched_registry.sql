-- Registry rows whose bilid is not in the match history; null bilids kept.
SELECT s.*
FROM signalitique_info s
WHERE s.bilid IS NULL
   OR s.bilid NOT IN (SELECT bilid FROM matched_pairs)
