-- Registry rows at each company's latest YYYY-MM-DD date, exact repeats once.
SELECT DISTINCT bilid, denomination, sigle, rc, tribunal, ice, date_technique
FROM (
    SELECT *, try_strptime(date_technique, '%Y-%m-%d') AS d
    FROM signalitique_info
    WHERE bilid IS NOT NULL AND regexp_full_match(date_technique, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
WHERE d IS NOT NULL
QUALIFY d = max(d) OVER (PARTITION BY bilid)
