-- Registry court names, null included, that equal no city name exactly.
SELECT tribunal, count(*) AS rows, count(DISTINCT bilid) AS companies
FROM signalitique_info s
WHERE NOT EXISTS (SELECT 1 FROM villes v WHERE v.ville = s.tribunal)
GROUP BY tribunal
