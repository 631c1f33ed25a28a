-- Distinct acronyms and registry names, lower-cased then trimmed of spaces.
SELECT value, trim(lower(value), ' ') AS cleaned
FROM (
    SELECT sigle AS value FROM personne_host
    UNION SELECT sigle FROM signalitique_info
    UNION SELECT denomination FROM signalitique_info
)
WHERE value IS NOT NULL
