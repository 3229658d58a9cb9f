-- with: first_base_rows, first_role_rows
SELECT
    line.snapshot,
    CASE
        WHEN line.person_id IS NULL THEN 'no_key'
        WHEN post.row_ord IS NULL THEN 'outside_cohort'
        WHEN line.row_ord = post.row_ord THEN 'base_used'
        WHEN is_base THEN 'base_extra'
        WHEN line.row_ord = held.row_ord THEN 'role_used'
        WHEN is_role THEN 'role_extra'
        WHEN line.link_type = '1' THEN 'role_rejected'
        ELSE 'other_link'
    END AS outcome,
    count(*) AS n,
    count(*) FILTER (originals.first_row IS NULL) AS repeats
FROM cleaned_registry AS line
LEFT JOIN first_base_rows AS post USING (snapshot, person_id)
LEFT JOIN first_role_rows AS held USING (snapshot, person_id)
LEFT JOIN (
    SELECT * EXCLUDE (row_ord, loaded_at), min(row_ord) AS first_row FROM registry GROUP BY ALL
) AS originals ON originals.first_row = line.row_ord
GROUP BY ALL
