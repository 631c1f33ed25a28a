-- Ledger rows whose client is null or not settled by the match history.
SELECT t.*
FROM match_trace t
WHERE t.numero_personne_host IS NULL
   OR t.numero_personne_host NOT IN (
        SELECT CAST(numero_personne_host AS BIGINT)
        FROM matched_pairs
        WHERE regexp_full_match(numero_personne_host, '[0-9]+')
   )
