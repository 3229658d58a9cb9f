-- with: numbered_roster
SELECT
    person_key,
    min(snapshot) AS valid_from,
    max(snapshot) AS valid_to,
    agency,
    grade,
    role_label,
    count(*) AS snapshots,
    bool_or(is_last) AS is_current
FROM (
    SELECT
        *,
        month_no - row_number() OVER (
            PARTITION BY person_key, agency, grade, role_label ORDER BY month_no
        ) AS run
    FROM numbered_roster
)
GROUP BY person_key, agency, grade, role_label, run
