-- Clients to retry for a run on 2025-01-15: all of them when the registry
-- has a date in January 2025, else those never attempted (by integer number).
SELECT p.*
FROM personne_host p
WHERE EXISTS (
        SELECT 1 FROM signalitique_info
        WHERE regexp_full_match(date_technique, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND date_trunc('month', try_strptime(date_technique, '%Y-%m-%d')) = DATE '2025-01-01'
      )
   OR p.numero_personne_host IS NULL
   OR NOT regexp_full_match(p.numero_personne_host, '[0-9]+')
   OR length(ltrim(p.numero_personne_host, '0')) > 18
   OR TRY_CAST(p.numero_personne_host AS HUGEINT) NOT IN (
        SELECT numero_personne_host FROM match_trace WHERE numero_personne_host IS NOT NULL
      )
