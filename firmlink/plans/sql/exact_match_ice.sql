-- Every standardized client and registry row pair with equal usable ICE keys, run time 2025-01-15.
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
std_registry AS (
    SELECT DISTINCT bilid, raison_sociale, sigle, rc_and_ct, ice
    FROM (
        SELECT s.bilid,
               trim(lower(s.denomination), ' ') AS raison_sociale,
               trim(lower(s.sigle), ' ') AS sigle,
               lower(trim(s.rc, ' ') || trim(coalesce(v.code_ville, s.tribunal), ' ')) AS rc_and_ct,
               s.ice,
               try_strptime(s.date_technique, '%Y-%m-%d') AS d
        FROM signalitique_info s
        LEFT JOIN villes v ON v.ville = s.tribunal
        WHERE s.bilid IS NOT NULL AND regexp_full_match(s.date_technique, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    )
    WHERE d IS NOT NULL
    QUALIFY d = max(d) OVER (PARTITION BY bilid)
),
c AS (SELECT *, lower(regexp_replace(ice, '[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']', '', 'g')) AS k FROM std_clients),
r AS (SELECT *, lower(regexp_replace(ice, '[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']', '', 'g')) AS k FROM std_registry)
SELECT c.numero_personne_host, r.bilid, 1.0 AS score, 0.0 AS jaccardDist,
       c.rc_and_ct AS rc_and_ct_client, r.rc_and_ct AS rc_and_ct_registry,
       c.sigle AS sigle_client, r.sigle AS sigle_registry,
       c.ice AS ice_client, r.ice AS ice_registry,
       c.raison_sociale AS rs_client, r.raison_sociale AS rs_registry,
       TIMESTAMP '2025-01-15 00:00:00' AS match_time
FROM c JOIN r ON c.k = r.k
WHERE (c.k IS NOT NULL AND c.k NOT IN ('', 'null') AND NOT regexp_full_match(c.k, '0+'))
