-- with: numbered_roster
SELECT
    old.agency AS from_agency,
    new.agency AS to_agency,
    count(*) AS moves,
    count(DISTINCT new.person_key) AS people,
    count(*) FILTER (old.has_role = 'Não' AND new.has_role = 'Sim') AS with_new_role
FROM numbered_roster AS new
JOIN numbered_roster AS old ON old.person_key = new.person_key AND old.month_no = new.month_no - 1
WHERE old.agency != new.agency
GROUP BY ALL
