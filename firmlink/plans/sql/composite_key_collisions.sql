-- Register keys that more than one (number, court) split produces.
SELECT rc_and_ct,
       count(DISTINCT [n, c]) AS splits,
       count(DISTINCT numero_personne_host) AS clients
FROM (
    SELECT numero_personne_host, trim(no_rgcom, ' ') AS n, trim(centr_imm, ' ') AS c,
           lower(trim(no_rgcom, ' ') || trim(centr_imm, ' ')) AS rc_and_ct
    FROM personne_host
    WHERE no_rgcom IS NOT NULL AND centr_imm IS NOT NULL
)
GROUP BY rc_and_ct
HAVING count(DISTINCT [n, c]) > 1
