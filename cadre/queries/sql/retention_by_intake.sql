-- with: numbered_roster
SELECT
    intake,
    months.snapshot,
    (months.month_no - intake_no)::INTEGER AS age,
    count(*) AS intake_size,
    count(listed.person_key) AS present,
    present / intake_size * 100 AS pct
FROM (
    SELECT person_key, min(snapshot) AS intake, min(month_no) AS intake_no
    FROM numbered_roster
    GROUP BY person_key
) AS people
JOIN roster_months AS months ON months.snapshot >= intake
LEFT JOIN build_roster AS listed
    ON listed.person_key = people.person_key AND listed.snapshot = months.snapshot
GROUP BY intake, months.snapshot, age
