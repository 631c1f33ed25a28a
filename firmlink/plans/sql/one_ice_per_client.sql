-- Smallest non-null type-09 identifier (text order) per client number.
SELECT numero_personne_host, min(valeur_identifiant) AS ice
FROM identifiant_personne
WHERE code_type_identifiant = '09' AND valeur_identifiant IS NOT NULL
GROUP BY numero_personne_host
