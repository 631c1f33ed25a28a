-- History rows at each pair's latest match time, exact repeats once.
SELECT DISTINCT *
FROM matched_pairs
QUALIFY match_time = max(match_time) OVER (PARTITION BY numero_personne_host, bilid)
