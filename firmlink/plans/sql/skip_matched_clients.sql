-- Client rows whose number is not in the match history; null numbers kept.
SELECT p.*
FROM personne_host p
WHERE p.numero_personne_host IS NULL
   OR p.numero_personne_host NOT IN (SELECT numero_personne_host FROM matched_pairs)
