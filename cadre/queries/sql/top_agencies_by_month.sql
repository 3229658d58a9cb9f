-- with: stream_agency_headcount, roster_months
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot ORDER BY total DESC, agency)::INT AS place
    FROM stream_agency_headcount
    JOIN roster_months USING (snapshot)
)
SELECT new.snapshot, new.agency, new.place, new.total, new.with_role, old.place AS previous_place
FROM ranked AS new
LEFT JOIN ranked AS old ON old.agency = new.agency AND old.month_no = new.month_no - 1
WHERE new.place <= 10
