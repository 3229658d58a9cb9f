-- with: first_base_rows
SELECT
    person_id,
    grade,
    min(snapshot) AS first_snapshot,
    max(snapshot) AS last_snapshot,
    count(*) AS snapshots,
    arg_max(row_ord, snapshot) AS last_row_ord,
    max(snapshot) = (SELECT max(snapshot) FROM first_base_rows) AS still_open
FROM first_base_rows
WHERE row_ord IN (SELECT row_ord FROM grade_labels WHERE suspect)
GROUP BY person_id, grade
