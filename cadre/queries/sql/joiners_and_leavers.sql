-- with: numbered_roster
WITH placed AS (
    SELECT month_no, person_key, coalesce(agency, 'NAN') AS agency FROM numbered_roster
),
paired AS (
    SELECT month_no, old.agency AS old_agency, new.agency AS new_agency
    FROM (SELECT * REPLACE (month_no + 1 AS month_no) FROM placed) AS old
    FULL JOIN placed AS new USING (month_no, person_key)
)
SELECT
    snapshot,
    agency,
    count(*) FILTER (old_agency = agency) AS opening,
    count(*) FILTER (old_agency IS NULL) AS joiners,
    count(*) FILTER (new_agency IS NULL) AS leavers,
    count(*) FILTER (old_agency != agency) AS moved_in,
    count(*) FILTER (new_agency != agency) AS moved_out,
    count(*) FILTER (new_agency = agency) AS closing
FROM (SELECT *, unnest(list_distinct([old_agency, new_agency])) AS agency FROM paired)
JOIN roster_months USING (month_no)
WHERE month_no > 1
GROUP BY snapshot, agency
