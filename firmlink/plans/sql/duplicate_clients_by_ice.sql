-- Pairs of distinct client numbers sharing a usable ICE key.
WITH clients AS (
    SELECT DISTINCT numero_personne_host, raison_sociale, sigle, rc_and_ct
    FROM (
        SELECT numero_personne_host,
               lower(trim(raisoc1_nom, ' ') || trim(raisoc2_prenom, ' ')) AS raison_sociale,
               trim(lower(sigle), ' ') AS sigle,
               lower(trim(no_rgcom, ' ') || trim(centr_imm, ' ')) AS rc_and_ct,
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
),
std_clients AS (
    SELECT c.numero_personne_host, c.raison_sociale, c.sigle, c.rc_and_ct, i.ice
    FROM clients c
    LEFT JOIN (
        SELECT numero_personne_host, min(valeur_identifiant) AS ice
        FROM identifiant_personne
        WHERE code_type_identifiant = '09' AND valeur_identifiant IS NOT NULL
        GROUP BY numero_personne_host
    ) i ON i.numero_personne_host = c.numero_personne_host
),
ids AS (
    SELECT DISTINCT numero_personne_host AS id, lower(regexp_replace(ice, '[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']', '', 'g')) AS key FROM std_clients
)
SELECT a.id AS client_a, b.id AS client_b, a.key
FROM ids a JOIN ids b ON a.key = b.key AND a.id < b.id
WHERE (a.key IS NOT NULL AND a.key NOT IN ('', 'null') AND NOT regexp_full_match(a.key, '0+'))
