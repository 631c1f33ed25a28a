-- Latest standardized version of every registry company, with its court code.
WITH std_registry AS (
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
)
SELECT * FROM std_registry
