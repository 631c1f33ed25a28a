-- Client identifiers of the company-identifier type, exactly '09'.
SELECT numero_personne_host, code_type_identifiant, valeur_identifiant
FROM identifiant_personne
WHERE code_type_identifiant = '09'
