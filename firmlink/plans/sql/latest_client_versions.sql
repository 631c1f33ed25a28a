-- Raw client rows at each client's latest readable time, exact repeats once.
SELECT DISTINCT numero_personne_host, raisoc1_nom, raisoc2_prenom, sigle, no_rgcom, centr_imm, time, categ
FROM (
    SELECT *,
           CASE
               WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(time, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(time, '%Y-%m-%d')
               WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                   THEN try_strptime(time, '%d/%m/%Y %H:%M')
           END AS t
    FROM personne_host
    WHERE numero_personne_host IS NOT NULL
)
WHERE t IS NOT NULL
QUALIFY t = max(t) OVER (PARTITION BY numero_personne_host)
