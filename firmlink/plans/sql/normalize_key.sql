-- Identifier values with every ASCII whitespace character removed, lower-cased.
SELECT value,
       lower(regexp_replace(value, '[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']', '', 'g')) AS key
FROM (
    SELECT valeur_identifiant AS value FROM identifiant_personne
    UNION
    SELECT ice AS value FROM signalitique_info
)
WHERE value IS NOT NULL
