-- Register key of each distinct (number, court) pair: both trimmed of
-- spaces, joined without separator, lower-cased; null if either is null.
SELECT DISTINCT no_rgcom, centr_imm,
       lower(trim(no_rgcom, ' ') || trim(centr_imm, ' ')) AS rc_and_ct
FROM personne_host
