-- Every client version row with its client's chosen company identifier.
SELECT p.*, o.ice
FROM personne_host p
LEFT JOIN (
    SELECT numero_personne_host, min(valeur_identifiant) AS ice
    FROM identifiant_personne
    WHERE code_type_identifiant = '09' AND valeur_identifiant IS NOT NULL
    GROUP BY numero_personne_host
) o ON o.numero_personne_host = p.numero_personne_host
